"""Laws the results must obey whatever the data layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from qualis.operators import features as FT
from qualis.plans import questions
from qualis.sources.tables import read_table


def test_holdout_split_is_partition_independent(spark, small_dir):
    a = questions.holdout_split(spark, str(small_dir))
    ids = read_table(spark, str(small_dir), "train_questions").select("Id").repartition(7).distinct()
    from qualis.functions.hashing import holdout_side
    b = ids.select("Id", holdout_side(F.col("Id")).alias("side"))
    assert sorted(a.collect()) == sorted(b.collect())
    sides = {r["side"] for r in a.collect()}
    assert sides <= {"train", "test"}
    assert a.count() == ids.count()


def test_vocabulary_laws(spark, small_dir):
    v = questions.frequency_vocabulary(spark, str(small_dir)).orderBy("term_id").collect()
    assert [r["term_id"] for r in v] == list(range(len(v)))
    assert all(a["tf"] >= b["tf"] for a, b in zip(v, v[1:]))
    assert all(r["df"] <= r["tf"] for r in v)
    alpha = questions.alphabetical_vocabulary(spark, str(small_dir)).orderBy("term_id").collect()
    assert [r["term_id"] for r in alpha] == list(range(len(alpha)))
    terms = [r["term"] for r in alpha]
    assert terms == sorted(terms, key=lambda t: t.encode("utf-8"))


def test_positions_do_not_depend_on_partitioning(spark):
    from qualis.operators.ranking import with_position
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for n in (1, 3, 16):
        got = with_position(df.repartition(n), [F.col("k")], "pos").collect()
        assert all(r["pos"] == r["k"] for r in got)


def test_validation_rows_never_change_the_vocabulary(spark, small_dir, tmp_path):
    train_only = FT.frequency_vocabulary(FT.load_documents(spark, str(small_dir), "ascii", "file", split="train"))
    both = FT.frequency_vocabulary(FT.load_documents(spark, str(small_dir), "ascii", "file"))
    assert sorted(train_only.collect()) == sorted(both.collect())


def test_word_counts_sum_to_token_total(spark, small_dir):
    from qualis.functions import text as T
    counts = questions.corpus_word_counts(spark, str(small_dir)).agg(F.sum("count")).first()[0]
    total = read_table(spark, str(small_dir), "train_questions") \
        .select(F.size(T.ascii_tokens(T.question_text())).alias("n")).agg(F.sum("n")).first()[0]
    assert counts == total


def test_filtered_tokens_are_subsequences(spark, small_dir):
    raw = {(r["split"], r["Id"]): r["tokens"] for r in questions.tokenize_questions(spark, str(small_dir)).collect()}
    for r in questions.filter_stop_words(spark, str(small_dir)).collect():
        it = iter(raw[(r["split"], r["Id"])])
        assert all(any(t == u for u in it) for t in r["tokens"])

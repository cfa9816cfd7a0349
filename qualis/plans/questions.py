"""Question-table jobs: text projections, tokens, vocabularies, labels, features, data quality.

"Per question" outputs have one row per distinct ``(split, Id)``: stored rows
repeated under one Id are exact copies, of which the first is kept where it is
read.  Corpus statistics instead count every stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualis.functions import hashing as H
from qualis.functions import text as T
from qualis.functions.numbers import seconds_between
from qualis.functions.stemmer import stem_tokens
from qualis.operators import features as FT
from qualis.operators.ordering import max_before
from qualis.operators.ranking import with_position
from qualis.operators.stems import stem_table
from qualis.session import fresh_dir, materialize
from qualis.sources.tables import (QUESTION_COLUMNS, distinct_question_rows, question_rows, questions_table, read_table,
                                   stop_words)

VALID_LABELS = ["HQ", "LQ_EDIT", "LQ_CLOSE"]


def question_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = distinct_question_rows(spark, tables_dir)
    return q.select("split", "Id", T.question_text().alias("text"), F.col("Y").alias("label"))


def preview_questions(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` training questions with the smallest Ids, all columns, ascending Id.

    The smallest Ids are found first (a top-n over the Id column only, each
    task keeping ``n``); only the rows of those Ids are then read whole and
    their copies collapsed.
    """
    rows = read_table(spark, tables_dir, "train_questions")
    first = rows.select("Id").distinct().orderBy("Id").limit(n)
    picked = rows.join(F.broadcast(first), "Id", "left_semi").dropDuplicates(["Id"])
    return picked.orderBy("Id").select(*QUESTION_COLUMNS)


def tokenize_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = distinct_question_rows(spark, tables_dir)
    return q.select("split", "Id", T.ascii_tokens(T.question_text()).alias("tokens"))


def _filtered(spark: SparkSession, tables_dir: str, rows: DataFrame, tokens: Column, lowercase: bool) -> DataFrame:
    """``rows`` with ``tokens`` rid of the table's stop words, matched in lower case or exactly."""
    return FT.without_words(rows.withColumn("tokens", tokens), FT.word_list(stop_words(spark, tables_dir), lowercase=lowercase))


def filter_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = distinct_question_rows(spark, tables_dir).select("split", "Id", "Title", "Body")
    return _filtered(spark, tables_dir, q, T.ascii_tokens(T.question_text()), lowercase=True).select("split", "Id", "tokens")


def stem_question_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions are stemmed where they are read: no tokens are shuffled."""
    return filter_stop_words(spark, tables_dir).select("split", "Id", stem_tokens(F.col("tokens")).alias("stems"))


def normalize_question_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = distinct_question_rows(spark, tables_dir)
    return q.select("split", "Id", T.normalize_unicode(T.question_text()).alias("text"))


def split_normalized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = distinct_question_rows(spark, tables_dir)
    return q.select("split", "Id", T.unicode_tokens(T.question_text()).alias("tokens"))


def _clean_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = distinct_question_rows(spark, tables_dir).select("split", "Id", "Title", "Body", F.col("Y").alias("label"))
    return _filtered(spark, tables_dir, q, T.unicode_tokens(T.question_text()), lowercase=False)


def clean_question_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_questions(spark, tables_dir).select("split", "Id", T.join_tokens(F.col("tokens")).alias("text"), "label")


def long_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_questions(spark, tables_dir).select("split", "Id", T.long_tokens(F.col("tokens")).alias("tokens"))


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every ASCII token over all stored training rows, before stop words."""
    rows = questions_table(spark, tables_dir, "train_questions")
    toks = rows.select(F.explode(T.ascii_tokens(T.question_text())).alias("term"))
    return toks.groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def frequency_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = FT.load_documents(spark, tables_dir, "ascii", "file", split="train")
    return FT.frequency_vocabulary(docs)


def alphabetical_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = FT.load_documents(spark, tables_dir, "unicode", "file", split="train")
    return FT.alphabetical_vocabulary(docs)


def _per_question_docs(spark: SparkSession, tables_dir: str, profile: str = "ascii") -> DataFrame:
    """One row per question with its token array and number of stored copies."""
    return FT.load_documents(spark, tables_dir, profile, "file", distinct=True)


def document_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.document_terms(_per_question_docs(spark, tables_dir), frequency_vocabulary(spark, tables_dir))


def dense_term_rows(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Counts of the ``k`` most frequent vocabulary terms as a dense ``array<int>`` per question.

    Each question's dense row is filled in place: before each of its (at most
    ``k``) entries come the zeros of the terms that it lacks.
    """
    top = frequency_vocabulary(spark, tables_dir).where(F.col("term_id") < k)
    kk = min(k, top.count())
    end = F.array(F.struct(F.lit(kk).alias("term_id"), F.lit(0).alias("tf")))  # brings the zeros after the last entry
    runs = F.zip_with(F.concat("pairs", end), F.concat(F.array(F.lit(-1)), "pairs.term_id"),
                      lambda pair, before: F.concat(F.array_repeat(F.lit(0), pair["term_id"] - before - 1), F.array(pair["tf"])))
    return FT.gathered_terms(_per_question_docs(spark, tables_dir), top).select(
        "split", "Id", F.slice(F.flatten(runs), 1, kk).alias("counts"), "label")


def frequency_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = question_rows(spark, tables_dir, "train").select("split", "Id", F.col("Y").alias("label"))
    return FT.frequency_label_index(docs)


def alphabetical_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = question_rows(spark, tables_dir).select("split", "Id", F.col("Y").alias("label"))
    index = FT.alphabetical_label_index(rows).select("label", "label_index")
    q = rows.dropDuplicates(["split", "Id"])  # ids and labels only
    return q.join(F.broadcast(index), "label", "left").select("split", "Id", "label", "label_index")


def featurize_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.question_features(_per_question_docs(spark, tables_dir), frequency_vocabulary(spark, tables_dir),
                                frequency_label_index(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = 1234, train_percent: int = 70) -> DataFrame:
    ids = read_table(spark, tables_dir, "train_questions").select("Id").distinct()
    return ids.select("Id", H.holdout_side(F.col("Id"), seed, train_percent).alias("side"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = question_rows(spark, tables_dir).select("split", "Id", F.col("Y").alias("label"))
    g = rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("Id").alias("distinct_ids"))
    # g holds one row per (split, label): a per-split window over it is small.
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def validate_questions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Questions breaking the input rules, one row per ``(split, Id)`` with an issue.

    The report is written as parquet to ``out_dir`` (by default a new folder
    under the shared folder) and read back.
    """
    rows = question_rows(spark, tables_dir)
    text_empty = (F.coalesce(F.col("Title"), F.lit("")) == "") & (F.coalesce(F.col("Body"), F.lit("")) == "")
    bad = F.col("Y").isNull() | ~F.col("Y").isin(VALID_LABELS)
    per = rows.groupBy("split", "Id").agg(
        F.max(F.col("Title").isNull()).alias("null_title"),
        F.max(F.col("Body").isNull()).alias("null_body"),
        F.max(text_empty).alias("empty_text"),
        F.max(bad).alias("bad_label"),
        (F.count(F.lit(1)) > 1).alias("repeated"))
    issues = per.where("null_title OR null_body OR empty_text OR bad_label OR repeated")
    out_dir = out_dir or fresh_dir(spark, "question-issues")
    issues.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def duplicate_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once, and whether all their rows are equal in every column.

    Ids are counted first (a shuffle of ids only); full rows are compared only
    for the repeated ids.
    """
    rows = question_rows(spark, tables_dir)
    rep = rows.groupBy("split", "Id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    cand = rows.join(rep.select("split", "Id"), ["split", "Id"], "left_semi")
    variants = cand.groupBy("split", "Id").agg(F.count_distinct(F.struct(*QUESTION_COLUMNS)).alias("v"))
    return rep.join(variants, ["split", "Id"]).select("split", "Id", "copies", (F.col("v") == 1).alias("same"))


def reposted_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts shared by two or more distinct Ids, over both tables.

    Texts are compared by a 256-bit digest taken where they are read, so only
    digests, ids and labels are shuffled.
    """
    rows = question_rows(spark, tables_dir).select(
        "split", "Id", F.col("Y").alias("label"), F.sha2(T.question_text(), 256).alias("digest"))
    g = rows.groupBy("digest").agg(
        F.array_sort(F.collect_set("Id")).alias("ids"),
        F.array_sort(F.collect_set("split")).alias("splits"),
        F.array_sort(F.collect_set("label")).alias("labels"))
    return (g.where(F.size("ids") > 1)
            .select(F.col("ids")[0].alias("first_id"), "ids", "splits", "labels",
                    (F.size("labels") > 1).alias("conflict")))


def late_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions created before some question with a smaller Id, with the lag in seconds."""
    q = question_rows(spark, tables_dir).select("split", "Id", "CreationDate").dropDuplicates(["split", "Id"])
    prior = max_before(q, "Id", "CreationDate", "latest_before")
    lag = seconds_between(F.col("CreationDate"), F.col("latest_before"))
    return (prior.where(F.col("latest_before") > F.col("CreationDate"))
            .select("split", "Id", "CreationDate", lag.alias("lag_s")))


def question_length_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = question_rows(spark, tables_dir)
    text = T.question_text()
    per = rows.select("split", F.col("Y").alias("label"), F.size(T.ascii_tokens(text)).alias("n"),
                      F.length(text).alias("chars"))
    return per.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("n").alias("mean_tokens"),
        F.max("n").cast("int").alias("max_tokens"), F.avg("chars").alias("mean_chars"))


def unseen_term_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of validation tokens outside the training vocabulary, per validation label.

    Per question, in-vocabulary tokens are counted against the (capped,
    broadcast) vocabulary; the figures are then weighted by each question's
    number of stored copies.
    """
    vocab = F.broadcast(frequency_vocabulary(spark, tables_dir).select("term", F.lit(True).alias("known")))
    v = FT.load_documents(spark, tables_dir, split="valid", distinct=True)
    per = (FT.term_entries(v, "Id", "label", "copies").join(vocab, "term", "left").groupBy("Id", "label", "copies")
           .agg(F.sum("n").alias("t"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known")))
    return per.groupBy("label").agg(
        F.sum(F.col("copies") * F.col("t")).cast("bigint").alias("tokens"),
        F.sum(F.col("copies") * (F.col("t") - F.col("known"))).cast("bigint").alias("unseen"),
        F.sum(F.when(F.col("known") == 0, F.col("copies")).otherwise(0)).cast("bigint").alias("questions_without_terms"),
    ).withColumn("rate", F.try_divide(F.col("unseen").cast("double"), F.col("tokens"))) \
        .select("label", "tokens", "unseen", "rate", "questions_without_terms")


def compare_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals, distinct terms and shared terms of the two profiles on labelled training rows."""
    docs = {p: FT.load_documents(spark, tables_dir, p, "file", split="train").where(F.col("label").isNotNull()) for p in ("ascii", "unicode")}
    totals = [d.agg(F.lit(p).alias("profile"), F.coalesce(F.sum(F.size("tokens")), F.lit(0)).alias("tokens"),
                    F.count_if(F.size("tokens") == 0).alias("questions_without_tokens")) for p, d in docs.items()]
    terms = (docs["ascii"].select(F.explode("tokens").alias("term"), F.lit(1).alias("a"), F.lit(0).alias("u"))
             .unionByName(docs["unicode"].select(F.explode("tokens").alias("term"), F.lit(0).alias("a"), F.lit(1).alias("u")))
             .groupBy("term").agg(F.max("a").alias("a"), F.max("u").alias("u")))
    sets = materialize(terms.agg(F.count_if(F.col("a") == 1).alias("ascii"), F.count_if(F.col("u") == 1).alias("unicode"),
                                 F.count_if((F.col("a") == 1) & (F.col("u") == 1)).alias("shared_terms")))
    distinct = sets.select(F.inline(F.array(*[F.struct(F.lit(p).alias("profile"), F.col(p).alias("terms"), "shared_terms") for p in docs])))
    return totals[0].unionByName(totals[1]).join(F.broadcast(distinct), "profile").select(
        "profile", "tokens", "terms", "shared_terms", "questions_without_tokens")


def stemmed_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stemmed variant's vocabulary: stems by count (ties by stem), with the surface terms each merges.

    Over labelled training rows (repeats counted), stop words removed. ``tf``
    and ``df`` count the stem; ``surface_terms`` is the number of distinct
    tokens that share it.  Capped like the frequency vocabulary.

    ``tf`` comes from the count of each distinct term, ``df`` from the stems of
    each row.
    """
    docs = FT.load_documents(spark, tables_dir, split="train").where(F.col("label").isNotNull())
    stems = stem_table(docs)
    counts = docs.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("tf"))
    merged = counts.join(stems, "term").groupBy("stem").agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("surface_terms"))
    rows = docs.select(F.explode(F.array_distinct(stem_tokens(F.col("tokens")))).alias("stem")).groupBy("stem").agg(F.count(F.lit(1)).alias("df"))
    ranked = with_position(merged.join(rows, "stem"), [F.desc("tf"), F.asc("stem")], "term_id")
    return materialize(ranked.where(F.col("term_id") < FT.MAX_VOCABULARY)
                       .select(F.col("term_id").cast("int"), "stem", "tf", "df", "surface_terms"))

"""The stages from raw documents to training batches."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from qualis.llm.queries import tokenizer_file


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(str(small_dir / "documents.parquet")).cache()
    kept = {"start": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(small_dir)).cache()
        kept[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == kept["start"].columns
            assert docs.where("n_chars <> length(text)").count() == 0
    assert kept["language_id"].count() == kept["start"].count()
    assert kept["near_duplicates"].select("text").distinct().count() == kept["near_duplicates"].count()
    model = SentencePieceProcessor(model_file=tokenizer_file())
    tokens = sum(len(model.encode(r["text"])) for r in kept["source_mix"].select("text").collect())
    assert kept["packing"].groupBy().sum("n_tokens").first()[0] == tokens


def test_documents_in_three_languages_are_kept(spark):
    rng = random.Random(8)
    # Three made-up languages with letters of their own, and a text of which none has the greater part.
    letters = {"xx": "abcdefg", "yy": "hijklmn", "zz": "opqrstu"}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))

    rows = [(i, text(lang, 60), lang, "a", None) for i, lang in enumerate([*letters] * 20)]
    rows += [(100, f"{text('xx', 80)} {text('yy', 70)} {text('zz', 50)}", None, "a", None), (101, "12 345", None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == {**{i: lang for i, _, lang, *_ in rows[:60]}, 100: "xx"}


def test_empty_documents_pass_through(spark, small_dir):
    docs = spark.read.parquet(str(small_dir / "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(small_dir))
    assert docs.count() == 0


def test_odd_rows_and_clashing_columns_pass_through(spark):
    # Made-up documents: copies, a shared passage, a very long text, and texts without words.
    passage = "a passage of some fifty bytes and more that two documents share"
    texts = [f"{n} made up text number {n * 7919} about {n * 104729} things" for n in range(12)]
    texts += [texts[0], None, "", " \n", f"first {passage}", f"the second one has {passage} too", "long words " * 20_000]
    rows = [(i, t, ["en", None][i % 3 == 1], ["a", None, "b"][i % 3], None, f"x{i}", i, i, i, i) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "this text came without any id", "en", "a", 1, "xNone", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                       "score string, size bigint, kept bigint, target bigint, _hash bigint")
    names, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == names
        seen[name] = docs.collect()
        assert all(r["score"] == f"x{r['doc_id']}" and r["size"] == r["kept"] == r["target"] == r["_hash"] == r["doc_id"]
                   for r in seen[name])
    assert {r["doc_id"] for r in seen["language_id"]} == {None, *range(13), 16, 17, 18}
    assert {r["doc_id"] for r in seen["near_duplicates"]} == {None, *range(12), 16, 17, 18}
    assert len(seen["near_duplicates"]) == 16
    cut = {r["doc_id"]: r["text"] for r in seen["repeated_passages"]}
    assert passage in cut[16] and passage not in cut[17] and cut[17].startswith("the second one has")
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len(seen["source_mix"])


def test_nothing_is_lost_without_languages_or_with_replacement_characters(spark):
    passage = "é a passage of some fifty bytes and more that two documents share é"
    # Made-up texts; the last holds replacement characters of its own, and a letter that the cut splits.
    texts = [f"first {passage}", f"\uFFFD second one \uFFFD {passage.replace('é', 'è')} end \uFFFD"]
    docs = spark.createDataFrame([(i, t, None, "a", None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 2
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept[0] == texts[0] and kept[1].count("\uFFFD") == 3 and passage[1:-1] not in kept[1]

"""Every corpus job on a small table folder: its columns, one row for each document, and plain versions of three results."""

from __future__ import annotations

import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from qualis.llm import language, mixing, queries, sharding, simhash, substrings
from tests.conftest import write_tables

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
COLUMNS = {
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score double",
    queries.source_mix: "doc_id bigint, source string, size bigint, source_size bigint, target double, taken bigint",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.document_shards: "doc_id bigint, slot int, shard string",
    queries.benchmark_matches: "query_id bigint, rank int, doc_id bigint, score double",
    queries.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.near_duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double, languages array<string>",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    # Made-up documents in two languages with letters of their own; shouted ones are bad.
    letters = {"xx": "abcdefg", "yy": "hijklmn"}
    docs = []
    for i in range(200):
        lang, n = ["xx", "yy"][i % 2], rng.choice([5, 80, 300])
        text = " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
        docs.append((i, text.upper() + "!!" if i % 3 == 0 else text, lang, ["a", "b", None][i % 3], None))
    docs += [(200, None, None, "a", None), (201, "", "xx", "b", None), (202, "12 ½ ² ①", "yy", None, None)]
    vectors = [(i, [float(x) for x in np.random.default_rng(i).standard_normal(64)], 0) for i in range(60)]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), {
        "documents": (docs, DOCS), "labels": ([(i, int(i % 3 != 0), 0) for i in range(200)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, docs[1][1]), (2, None)], "item_id bigint, text string"),
        "embeddings": (vectors, "vec_id bigint, embedding array<float>, label int")})


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_and_rows(spark, folder, job):
    found = job(spark, folder)
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == COLUMNS[job].replace("  ", " ")
    if "doc_id" == found.columns[0]:
        assert sorted(r["doc_id"] for r in found.select("doc_id").collect()) == list(range(203))


def test_shards_equal_claiming_slots_in_turn(spark, folder):
    def preferred(name):
        slot, step = sharding._number(name, "offset"), sharding._number(name, "skip") % (sharding.SLOTS - 1) + 1
        for _ in range(sharding.SLOTS):
            yield slot % sharding.SLOTS
            slot += step

    wanted, owner = {name: preferred(name) for name in sorted(queries.SHARDS)}, {}
    while len(owner) < sharding.SLOTS:
        for name, slots in wanted.items():
            if len(owner) < sharding.SLOTS:
                owner[next(slot for slot in slots if slot not in owner)] = name
    for r in queries.document_shards(spark, folder).collect():
        slot = (xxh64_intdigest(struct.pack("<q", r["doc_id"]), 42) + 2**63) % 2**64 - 2**63
        assert r["slot"] == slot % sharding.SLOTS and r["shard"] == owner[r["slot"]]


def test_quality_and_language_of_documents_never_learned_from(spark, folder):
    labels = {i: int(i % 3 != 0) for i in range(200)}
    scored = [r for r in queries.document_quality(spark, folder).where("held_out").collect() if r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in scored]) > 0.9
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in scored)
    found = {r["doc_id"]: r["lang_pred"] for r in queries.document_languages(spark, folder).collect()}
    assert {i: found[i] for i in range(200)} == {i: ["xx", "yy"][i % 2] for i in range(200)}
    assert found[200] == found[201] == found[202] == "und"  # number signs are no letters


def test_callers_columns_never_clash(spark):
    inner = ["_id", "_check", "_ranges", "_slot", "_order", "_source", "_shard", "_hash", "_others", "kept", "_", "root"]
    rows = [(i, f"text {i} of many words", "a", 5, *[f"{c}{i}" for c in inner]) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint, " + ", ".join(f"`{c}` string" for c in inner))
    for changed in (substrings.remove_repeats(docs), sharding.place(docs, "doc_id", ["a", "b"]), mixing.mix_sources(docs),
                    simhash.without_near_duplicates(docs), language.identify(docs, language.LanguageModel.fit(docs.withColumn("lang", F.lit("xx"))))):
        for r in changed.collect():
            assert all(r[c] == f"{c}{r['doc_id']}" for c in inner if c in docs.columns and not (c == "kept" and "removed" in changed.columns))
        assert set(docs.columns) <= set(changed.columns)


def test_empty_tables_give_no_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert sharding.place(docs, "doc_id", ["a"]).count() == 0
    assert language.identify(docs, language.LanguageModel.fit(docs)).count() == 0
    assert simhash.without_near_duplicates(docs).count() == 0

"""The corpus operators against brute-force versions on small invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from qualis.llm import language, mixing, nearest, packing, quality, search, sharding, simhash, substrings, tokens
from qualis.llm.common import word_count
from qualis.llm.queries import benchmark_matches, packed_batches, tokenizer_file
from tests.conftest import write_tables

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, shared passages, one very long text, nulls, empty texts and repeated rows."""
    rng = random.Random(5)
    passage, texts = words(rng, 30), []
    for i in range(60):
        text = words(rng, rng.randint(1, 120))
        texts.append(f"{text} {passage} é{i}" if i % 4 == 0 else text)
    texts += [texts[3], texts[3] + " more", None, "", "   \n", "one", "one two", "née à côté " * 9, words(rng, 20_000), "ab" * 80, "\x00" * 60]
    found = [(i, t, "en", ["a", "b", None, "c"][i % 4], None) for i, t in enumerate(texts)]
    return [*found, found[5], found[5], (7, "another text under a used id " * 4, None, "a", 1), (None, texts[8], "en", "b", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_nearest_neighbours_equal_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    held = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 24, 0), (2_000, None, 0), (2_020, [0.0] * 24, 0), (2_040, [float("nan")] * 24, 0),
           (2_060, [None] * 24, 0), (2_080, [1.0, 2.0], 0), (0, held[0][1], 0)]
    table = spark.createDataFrame(held + odd, "vec_id bigint, embedding array<float>, score int")
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20, block_rows=200, query_rows=30).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 900, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, got in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert all(s == scores[i] for _, i, s in got)
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        hits += len(set(best) & {i for _, i, _ in got})
    assert hits >= 0.99 * 20 * len(found)
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    sized = docs.withColumn("size", word_count("text"))
    got = mixing.mix_sources(sized, mixing.Mix(shard_words=3_000)).collect()
    assert len(got) == docs.count()
    sizes = Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1, 5], strict=True))
    level = {s: 0.0 for s in sizes}
    full: set = set()
    while True:  # share again what full sources can't take
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        level = {s: 2 * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if level[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for source, size in sizes.items():
        mine = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in mine} == {size}
        assert mine[0]["target"] == pytest.approx(level[source])
        assert sum(r["taken"] for r in mine) == pytest.approx(level[source], abs=16 * (1 + size / 1_000))
    again = mixing.mix_sources(sized.repartition(3), mixing.Mix(shard_words=3_000)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mixing.mix_sources(empty.withColumn("size", word_count("text"))).count() == 0


def test_written_mix_holds_the_taken_words(docs):
    mixed = mixing.mix_sources(docs.withColumn("size", word_count("text")))
    taken = mixed.agg(F.sum("taken")).first()[0]
    written = mixing.written_out(mixed)
    assert written.agg(F.sum(word_count("text"))).first()[0] == taken
    originals = {r["text"] for r in docs.collect()}
    assert all(any(o and o.startswith(r["text"]) for o in originals) for r in written.collect())


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(2)
    for seats in (1, 7, 100, 1_003):
        votes = {f"c{i:02}": rng.choice([0.0, rng.random() * 10, rng.random() * 1_000]) for i in range(40)}
        cells = spark.createDataFrame(list(votes.items()), "cell string, votes double")
        got = {r["cell"]: r["seats"] for r in mixing.apportion(cells, ["cell"], seats).collect()}
        quotients = sorted(((-v / (k + 0.5), c) for c, v in votes.items() if v for k in range(seats)))[:seats]
        assert got == {c: Counter(c for _, c in quotients)[c] for c in votes}


def test_token_counts_equal_the_library_at_every_prefix(spark, docs, rows, empty):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    more = [(900 + i, t) for i, t in enumerate(["  two  spaces ", "a▁b <s> </s>", "日本語 🎉 ﬁ ².", "aaaaaaaaaaaaaaaa", "12 345,6\r\n\tx_y"])]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id bigint, text string"))
    texts = Counter((i, t) for i, t, *_ in [*rows, *more])
    got = tokens.count_tokens(table.join(table.select("doc_id").distinct(), "doc_id", "left"), file, budget=40, prefixes=True).collect()
    assert len(got) == sum(texts.values())
    by_id = {r["doc_id"]: r for r in got}
    for (doc_id, text), _ in texts.items():
        if doc_id in (7, None):
            continue
        r, text = by_id[doc_id], text or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        if len(text) < 300:
            counts = [len(model.encode(text[:i])) for i in range(1, len(text) + 1)]
            assert r["prefix_tokens"] == counts
            assert r["fitting_chars"] == max([i for i, n in enumerate(counts, 1) if n <= 40], default=0)
    assert tokens.count_tokens(empty, file).count() == 0


def brute_repeats(rows, length=50):
    first = {}
    for doc_id, text, *_ in rows:
        value = (text or "").encode()
        for s in range(len(value) - length + 1) if doc_id is not None else ():
            first[value[s:s + length]] = min(first.get(value[s:s + length], doc_id), doc_id)
    out = []
    for doc_id, text, *_ in rows:
        value = (text or "").encode()
        gone = [False] * len(value)
        for s in range(len(value) - length + 1) if doc_id is not None else ():
            if first[value[s:s + length]] < doc_id:
                gone[s:s + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, spans, hashlib.sha256(bytes(b for b, g in zip(value, gone, strict=True) if not g)).hexdigest()))
    return Counter(out)


def test_repeats_equal_brute_force(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 20_000)
    got = substrings.remove_repeats(docs.withColumn("kept", F.lit(1))).collect()
    assert Counter((r["doc_id"], len(r["removed"]), hashlib.sha256(r["kept"]).hexdigest()) for r in got) == brute_repeats(rows)
    assert substrings.remove_repeats(empty).count() == 0


def test_loser_tree_merges_with_common_prefixes():
    rng = random.Random(4)
    for runs in (1, 2, 5, 9):
        keys = [sorted(bytes(rng.choices(b"ab", k=12)) for _ in range(rng.randint(0, 40))) for _ in range(runs)]
        prefixes = [substrings.common_prefixes(np.frombuffer(b"".join(k), np.uint8).reshape(-1, 12)).tolist() for k in keys]
        order, shared = substrings.merge(list(zip(keys, prefixes, strict=True)))
        merged = [keys[r][i] for r, i in order]
        assert merged == sorted(sum(keys, []))
        assert shared[1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:], strict=False)]


def test_shards_are_even_stable_and_complete(docs):
    names = [f"s{i}" for i in range(12)]
    table = sharding.lookup_table(names)
    held = np.bincount(table)
    assert held.max() - held.min() <= 1
    fewer = sharding.lookup_table(names[:-1])
    moved = (table != fewer) & (table != 11)
    assert moved.mean() < 0.1
    placed = sharding.place(docs.withColumn("shard", F.lit(0)), "doc_id", names)
    assert placed.count() == docs.count()
    assert placed.where("shard is null").count() == 0
    assert placed.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    for slots in (100, 7):
        with pytest.raises(ValueError):
            sharding.lookup_table(names, slots)


def test_search_equals_scoring_every_document(spark, docs, rows, empty):
    queries = [(1, rows[4][1]), (2, "one ONE two"), (3, ""), (4, None), (5, "nowhere"), (None, "one"), (6, " ".join(rows[3][1].split()[:3]))]
    table = spark.createDataFrame(queries, "query_id bigint, text string")
    texts = [(i, Counter(search.terms_of(t))) for i, t, *_ in rows if i is not None]
    mean = sum(sum(c.values()) for _, c in texts) / len(texts)
    df = Counter(t for _, c in texts for t in c)
    want = []
    for query, text in queries[:5] + queries[6:]:
        scores = []
        for doc_id, c in texts:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            score = sum(n * log(1 + (len(texts) - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2 / (c[t] + norm) for t, n in Counter(search.terms_of(text)).items() if t in c)
            if score:
                scores.append((-round(score, 9), doc_id))
        want += [(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:7], 1)]
    got = search.search(docs, table, k=7, segment_docs=16, query_rows=4).collect()
    assert sorted((r["query_id"], r["rank"], r["doc_id"], round(r["score"], 9)) for r in got) == sorted(want)
    assert search.search(empty, table).count() == 0


def test_search_reads_the_documents_once(spark, rows, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(counted), DOCS)
    queries = docs.where("doc_id < 30").select(F.col("doc_id").alias("query_id"), "text").checkpoint()
    before = read.value
    found = sorted(search.search(docs, queries, k=5, segment_docs=16, query_rows=4).collect())
    assert read.value - before == len(rows)
    assert {r["query_id"] for r in found} == set(range(30))
    monkeypatch.setattr(search, "KEPT_TERMS", 10)  # more terms than are sent to every task
    assert sorted(search.search(docs, queries, k=5, segment_docs=16, query_rows=1_000).collect()) == found
    monkeypatch.setattr(search, "SEGMENT_BYTES", 100)  # a few texts each
    assert sorted(search.search(docs, queries, k=5).collect()) == found


def test_every_benchmark_passage_is_searched(spark, tmp_path):
    rng = random.Random(6)
    passages = [(i, words(rng, 12)) for i in range(25)]
    held = [(100 + i, f"{words(rng, 40)} {text} {words(rng, 40)}", "en", "a", None) for i, text in passages]
    folder = write_tables(spark, tmp_path, {"documents": (held, DOCS), "benchmark": (passages, "item_id bigint, text string")})
    best = benchmark_matches(spark, folder).where("rank = 1").collect()
    assert {r["query_id"]: r["doc_id"] for r in best} == {i: 100 + i for i, _ in passages}


def test_quality_is_learned_from_document_labels(spark, docs):
    rng = random.Random(1)
    # Made-up documents: bad ones have one shouting passage among plain ones.
    made = []
    for i in range(400):
        parts = [words(rng, 130) for _ in range(3)]
        if i % 2:
            parts[rng.randrange(3)] = words(rng, 130).upper().replace(" ", "!! ")
        made.append((i, " ".join(parts), 1 - i % 2))
    table = spark.createDataFrame(made, "doc_id bigint, text string, label int")
    model = quality.fit_quality(table, table.where("doc_id < 300").select("doc_id", "label"))
    scored = quality.score_quality(table.where("doc_id >= 300"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["label"]) for r in scored]) > 0.95
    odd = quality.score_quality(docs.withColumn("score", F.lit("x")), model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    small = quality.fit_quality(table, table.select("doc_id", "label"), sample_bytes=200_000)  # a part of the texts, whole
    scored = quality.score_quality(table, small).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["label"]) for r in scored]) > 0.9
    untrained = quality.fit_quality(table, table.limit(0).select("doc_id", "label"))
    assert quality.score_quality(table.limit(1), untrained).first()["score"] == 0.5


def plain_fingerprint(text: str | None) -> int:
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i:i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
    counts = [sum(xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
    return sum(1 << b for b, n in enumerate(counts) if 2 * n > len(shingles))


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    prints = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    group = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            group[a] = min(group[b] for b, (_, y) in enumerate(prints) if (x ^ y).bit_count() <= 2)
    least = {g: min(i for (i, _), h in zip(prints, group, strict=True) if h == g and i is not None) for g in group}
    want = Counter((i, p, least[g]) for (i, p), g in zip(prints, group, strict=True))
    got = simhash.near_duplicates(docs)
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got.collect()) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_bit_slices_equal_plain_distances(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    prints = np.concatenate([base, *(base ^ np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64) for _ in range(4))])
    for radius in (0, 1, 2, 3, 7):
        assert (simhash.near(prints, radius) == (np.bitwise_count(prints[:, None] ^ prints) <= radius)).all()
    monkeypatch.setattr(simhash, "TILE", 8)  # large groups are compared in tiles
    chain = np.cumsum([3 << (i * 2) for i in range(20)], dtype=np.uint64)
    frame = spark.createDataFrame([(int(p),) for p in chain], "fingerprint bigint")
    from qualis.llm.components import components
    assert {r["root"] for r in components(simhash._links(frame, 2)).collect()} == {int(chain.min())}


def test_languages_and_mixtures_are_told_apart(spark, docs, empty):
    rng = random.Random(3)
    # Two made-up languages with letters of their own.
    made = [(i, words(rng, 60, "abcdefg" if i % 2 else "gtuvwxyz"), ["xx", "yy"][i % 2]) for i in range(100)]
    table = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    model = language.LanguageModel.fit(table)
    both = f"{words(rng, 60, 'abcdefg')} {words(rng, 30, 'gtuvwxyz')}"
    assert model.predict(both)[0] == "yy" and model.predict(both)[2] == ["yy", "xx"] and 0.5 < model.predict(both)[1] < 0.8
    assert all(model.predict(t)[0] == lang and model.predict(t)[2] == [lang] for _, t, lang in made)
    got = language.identify(docs.withColumn("score", F.lit(9)), model)
    assert got.count() == docs.count()
    for r in got.collect():
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) and 0 <= r["score"] <= 1
    assert language.LanguageModel.fit(empty).predict("text") == ("und", 0.0, [])


def test_buckets_pad_least():
    from itertools import combinations
    rng = np.random.default_rng(2)
    for buckets in (1, 2, 3, 12):
        counts = rng.integers(0, 5, 11) * rng.integers(0, 2, 11)
        counts[10] = 1

        def padding(bounds, counts=counts):
            return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in enumerate(counts) if n)

        best = min(padding([*c, 10]) for k in range(min(buckets, 11)) for c in combinations(range(10), k))
        bounds = packing.bucket_bounds(counts, buckets)
        assert len(bounds) <= buckets and padding(bounds) == best


def test_packing_holds_every_token_once(docs, empty):
    counted = docs.withColumn("n_tokens", word_count("text"))
    got = packing.pack(counted, max_tokens=64, buckets=5, batch_tokens=256, shard_rows=40).collect()
    assert sum(r["n_tokens"] for r in got) == counted.agg(F.sum("n_tokens")).first()[0]
    assert len({r["padded_tokens"] for r in got}) <= 5
    sizes = Counter((r["padded_tokens"], r["shard"], r["batch"]) for r in got)
    assert all(n * padded <= 256 for (padded, _, _), n in sizes.items())
    assert all(r["n_tokens"] <= r["padded_tokens"] for r in got)
    assert packing.pack(empty.withColumn("n_tokens", word_count("text"))).count() == 0


def test_batches_are_sized_in_tokens(spark, docs, tmp_path):
    made = [(1, "unbroken" * 2_000, "en", "a", None), (2, "two words", "en", "a", None), (3, None, "en", "a", None)]
    folder = write_tables(spark, tmp_path, {"documents": (made, DOCS)})
    exact = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(spark.createDataFrame(made, DOCS), tokenizer_file()).collect()}
    packed = packed_batches(spark, folder).collect()
    assert exact[1] > 2_048 and max(r["n_tokens"] for r in packed) == 2_048
    assert {i: sum(r["n_tokens"] for r in packed if r["doc_id"] == i) for i in exact} == exact
    by_prefix = tokens.count_tokens(docs, tokenizer_file()).select("doc_id", "n_tokens").collect()
    assert Counter(tokens.total_tokens(docs, tokenizer_file()).collect()) == Counter(by_prefix)


def test_held_out_documents_follow_the_checksum(docs):
    from qualis.llm.common import is_held_out
    for r in docs.select("doc_id", is_held_out("doc_id").alias("out")).collect():
        assert r["out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)

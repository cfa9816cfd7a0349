"""Exact BM25 top-k search with block-max WAND.

Documents are indexed in segments of bounded size: one posting list per query
term, cut into blocks whose best possible score is known.  Each segment skips
the blocks and documents that can't enter its top k, and segments are merged
exactly because all of them score with the statistics of the whole table.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappush, heapreplace
from math import fsum, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualis.llm.common import broadcast_if_small
from qualis.session import materialize

TERM = re.compile(r"\w+")
BLOCK = 64
SEGMENT_BYTES = 64 << 20
END = 2**62
K1, B = 1.2, 0.75
LENGTHS = ""  # no text has this term
KEPT_TERMS = 100_000
INDEX = "segment string, term string, docs array<bigint>, numbers array<int>"


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").lower())


class Postings:
    """A term's documents in one segment with their scores, read from left to right."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray):
        starts = np.arange(0, len(docs), BLOCK)
        self.docs, self.scores = [*docs.tolist(), END], scores.tolist()
        self.block_best = np.maximum.reduceat(scores, starts).tolist()
        self.block_last = docs[np.minimum(starts + BLOCK, len(docs)) - 1].tolist()
        self.best, self.at, self.doc = max(self.block_best), 0, self.docs[0]

    def move(self, doc: int) -> None:
        """Go to the first document not before ``doc``."""
        self.at = bisect_left(self.docs, doc, self.at)
        self.doc = self.docs[self.at]

    def block(self, doc: int) -> tuple[float, int]:
        """The best score and the last document of the block that would hold ``doc``."""
        block = bisect_left(self.block_last, doc, self.at // BLOCK)
        return (self.block_best[block], self.block_last[block]) if block < len(self.block_best) else (0.0, END)


def top_documents(lists: list[Postings], k: int) -> list[tuple[float, int]]:
    """The ``k`` best ``(score, document)``, ties to the earlier document, by block-max WAND."""
    heap: list[tuple[float, int]] = []
    floor = 0.0
    slack = 1 + 1e-9  # sums in another order may round differently
    while True:
        lists = sorted((p for p in lists if p.doc < END), key=lambda p: p.doc)
        bound, pivot = 0.0, -1
        for i, postings in enumerate(lists):
            bound += postings.best
            if bound * slack > floor:
                pivot = i
                break
        if pivot < 0:
            return sorted(((s, -d) for s, d in heap), key=lambda x: (-x[0], x[1]))
        doc = lists[pivot].doc
        while pivot + 1 < len(lists) and lists[pivot + 1].doc == doc:
            pivot += 1
        blocks = [p.block(doc) for p in lists[:pivot + 1]]
        if sum(best for best, _ in blocks) * slack > floor:
            for postings in lists[:pivot]:
                if postings.doc < doc:
                    postings.move(doc)
            score = fsum(p.scores[p.at] for p in lists[:pivot + 1] if p.doc == doc)
            if len(heap) < k:
                heappush(heap, (score, -doc))
            elif score > heap[0][0]:
                heapreplace(heap, (score, -doc))
            floor = heap[0][0] if len(heap) == k else 0.0
            after = doc + 1
        else:
            after = min(last for _, last in blocks) + 1
            if pivot + 1 < len(lists):
                after = min(after, lists[pivot + 1].doc)
        for postings in lists[:pivot + 1]:
            postings.move(after)


def _index(docs: DataFrame, vocabulary: frozenset[str] | None, segment_docs: int) -> DataFrame:
    """Posting lists by segment, of ``vocabulary`` or of all terms; under ``LENGTHS`` each segment's ids and lengths."""
    wanted = vocabulary.__contains__ if vocabulary is not None else bool

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segment(rows: list[tuple[int, int, Counter]]) -> pa.RecordBatch:
            rows.sort(key=lambda r: r[0])
            lists: dict[str, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
            for at, (_, _, found) in enumerate(rows):
                for term, n in found.items():
                    lists[term][0].append(at)
                    lists[term][1].append(n)
            columns = [(LENGTHS, [r[0] for r in rows], [r[1] for r in rows]), *((t, *x) for t, x in lists.items())]
            return pa.RecordBatch.from_pydict({
                "segment": [f"{TaskContext.get().partitionId()}-{number}"] * len(columns),
                "term": pa.array([c[0] for c in columns], pa.string()),
                "docs": pa.array([c[1] for c in columns], pa.list_(pa.int64())),
                "numbers": pa.array([c[2] for c in columns], pa.list_(pa.int32()))})

        rows, held, number = [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                terms = terms_of(text.as_py())
                rows.append((doc_id.as_py(), len(terms), Counter(filter(wanted, terms))))
                held += text.as_buffer().size if text.is_valid else 0
                if len(rows) == segment_docs or held >= SEGMENT_BYTES:
                    yield segment(rows)
                    rows, held, number = [], 0, number + 1
        if rows:
            yield segment(rows)

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(build, INDEX)


def _asked(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query and how often it has them; queries without terms are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(terms_of(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "query_id": batch["query_id"],
                "terms": pa.array([list(terms) for terms in found], pa.list_(pa.string())),
                "times": pa.array([list(terms.values()) for terms in found], pa.list_(pa.int32()))})

    known = queries.where(F.col("query_id").isNotNull()).select(F.col("query_id").cast("bigint"), "text")
    return known.mapInArrow(count, "query_id bigint, terms array<string>, times array<int>").where(F.size("terms") > 0)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, segment_docs: int = 8_192, query_rows: int = 1_000) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and
    ``text``; other columns are ignored.  The documents are read and indexed
    once, in segments of at most ``segment_docs`` documents that are closed
    after ``SEGMENT_BYTES`` of text.  Queries are dealt into blocks of about ``query_rows``, and every pair
    of a segment and a query block is one task's work, so neither side has to
    fit in one place.  Returns ``query_id, rank, doc_id, score``; ranks start
    at 1 and ties go to the smaller id.
    Terms are lower-cased runs of word characters, and a term that a query
    repeats counts as often.  Documents without any term of the query are not
    returned, so empty and null texts on either side give no rows; rows with a
    null id take no part; repeated documents are ranked each.
    """
    asked = materialize(_asked(queries))
    blocks = max(1, -(-asked.count() // query_rows))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    wanted = asked.select("block", F.explode(F.concat(F.array(F.lit(LENGTHS)), "terms")).alias("term")).distinct()
    terms = wanted.select("term").distinct().limit(KEPT_TERMS + 1).collect()
    vocabulary = frozenset(r["term"] for r in terms) if len(terms) <= KEPT_TERMS else None
    index = materialize(_index(docs, vocabulary, segment_docs))
    segments = index.where(F.col("term") == LENGTHS)
    n, length = segments.agg(
        F.coalesce(F.sum(F.size("docs")), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("numbers", F.lit(0).cast("bigint"), lambda a, x: a + x)), F.lit(0))).first()
    mean = length / n if length else 1.0
    counts = index.groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    wanted = broadcast_if_small(materialize(wanted.join(counts, "term")), KEPT_TERMS)

    def answer(segment: pa.Table, queries: pa.Table) -> pa.Table:
        rows = {t: i for i, t in enumerate(segment["term"].to_pylist())}
        ids, lengths = (segment[c][rows[LENGTHS]].values.to_numpy() for c in ("docs", "numbers"))
        norm = K1 * (1 - B + B * lengths / mean)
        held = {}
        for term, i in rows.items():
            if term != LENGTHS:
                at, tf, df = segment["docs"][i].values.to_numpy(), segment["numbers"][i].values.to_numpy(), segment["df"][i].as_py()
                held[term] = at, log(1 + (n - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + norm[at])
        found = [(query, int(ids[at]), score)
                 for query, terms, times in zip(*(queries[c].to_pylist() for c in ("query_id", "terms", "times")), strict=True)
                 for score, at in top_documents(
                     [Postings(held[t][0], held[t][1] * often) for t, often in zip(terms, times, strict=True) if t in held], k)]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "doc_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    pairs = segments.select(F.col("segment").alias("to_segment"),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"))
    everywhere = pairs.join(asked, "block").withColumnRenamed("block", "to_block")
    found = (index.join(wanted, "term").groupBy("segment", "block")
             .cogroup(everywhere.groupBy("to_segment", "to_block"))
             .applyInArrow(answer, "query_id bigint, doc_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))

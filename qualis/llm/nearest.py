"""Approximate nearest neighbours with randomly rotated one-bit codes.

Every vector is rotated by one random orthogonal matrix and kept as the signs
of its components (one bit each) plus two correction scalars: its length, and
the inner product between its direction and its code.  The inner product with
a query is estimated from the packed bits alone, with an error bound; only
vectors whose upper bound reaches the best scores found so far are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.session import materialize

QUERY_PLANES = 4
QUERY_BATCH = 32


def usable(vector: Column | str) -> Column:
    """True for vectors that are not null or zero and hold only finite components."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(bits, axis=1)
    pad = -packed.shape[1] % 8
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, pad)))).view(np.uint64)


class Codes:
    """One-bit codes and correction scalars of a block of vectors."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray, confidence: float):
        self.dim, self.confidence = vectors.shape[1], confidence
        rotated = vectors @ turn
        self.length = np.linalg.norm(rotated, axis=1)
        self.words = _pack(rotated > 0)
        self.ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        self.match = np.abs(rotated).sum(axis=1) / (self.length * np.sqrt(self.dim))
        spread = np.sqrt(np.maximum(1 - self.match**2, 0)) / self.match
        self.error = self.length * spread * confidence / np.sqrt(max(self.dim - 1, 1))

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with rotated ``queries`` and their error bounds."""
        low = queries.min(axis=1, keepdims=True)
        step = np.maximum(queries.max(axis=1, keepdims=True) - low, 1e-300) / (2**QUERY_PLANES - 1)
        level = np.rint((queries - low) / step).astype(np.uint8)
        total = np.zeros((len(queries), len(self.words)), dtype=np.int32)
        for plane in range(QUERY_PLANES):
            mask = _pack((level >> plane) & 1)
            for word in range(mask.shape[1]):
                total += np.bitwise_count(mask[:, word, None] & self.words[None, :, word]) * np.int32(1 << plane)
        on_code = (2 * (low * self.ones + step * total) - queries.sum(axis=1, keepdims=True)) / np.sqrt(self.dim)
        rounding = step * self.confidence / np.sqrt(12) * (self.length / self.match)
        bound = np.linalg.norm(queries, axis=1)[:, None] * self.error + rounding
        return on_code * (self.length / self.match), bound


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 seed: int = 7, confidence: float = 2.5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and exact scores of its ``k`` best vectors of one block."""
    turn = rotation(vectors.shape[1], seed)
    codes = Codes(vectors, turn, confidence)
    for at in range(0, len(queries), QUERY_BATCH):
        estimates, bounds = codes.estimate(queries[at:at + QUERY_BATCH] @ turn)
        for i in range(len(estimates)):
            query_id, query = query_ids[at + i], queries[at + i]
            estimate = np.where(ids == query_id, -np.inf, estimates[i])
            first = _best(ids, estimate, k)
            first = first[estimate[first] > -np.inf]
            if not len(first):
                continue
            floor = (vectors[first] * query).sum(axis=1).min() if len(first) == k else -np.inf
            possible = estimate + bounds[i] >= floor
            possible[first] = True
            chosen = np.flatnonzero(possible & (ids != query_id))
            scores = (vectors[chosen] * query).sum(axis=1)
            top = _best(ids[chosen], scores, k)
            yield query_id, ids[chosen][top], scores[top]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 16_384,
                       query_rows: int = 8_192, seed: int = 7) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    ``is_query`` picks the queries among its rows; a query is never its own
    neighbour.  Vectors and queries are dealt into blocks of bounded size, and
    every pair of a vector block and a query block is one task's work, so no
    side is ever broadcast.

    Returns ``query_id, rank, vec_id, score``: the score is the exact inner
    product in double precision, ranks start at 1, and ties go to the smaller
    id.  Null ids and unusable vectors (see :func:`usable`) take no part;
    vectors of different length are never compared; of rows sharing an id the
    one with the smallest vector counts.  An empty table gives no rows.
    """
    clean = materialize(vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
                        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
                        .agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
                        .withColumn("_dim", F.size("embedding")))
    asked = clean.where(is_query)
    blocks = max(1, -(-clean.count() // block_rows))
    query_blocks = max(1, -(-asked.count() // query_rows))
    block, query_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
    left = clean.select("_dim", block.alias("_block"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("_queries"), "vec_id", "embedding")
    right = asked.select("_dim", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"),
                         query_block.alias("_queries"), "vec_id", "embedding")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["vec_id"].to_numpy()
        return ids, table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and queries.num_rows:
            found = list(search_block(*matrix(candidates), *matrix(queries), k=k, seed=seed))
        sizes = [len(ids) for _, ids, _ in found]
        return pa.table({
            "query_id": pa.array(np.repeat(np.array([q for q, _, _ in found], dtype=np.int64), sizes), pa.int64()),
            "vec_id": pa.array(np.concatenate([np.empty(0, np.int64), *(ids for _, ids, _ in found)]).astype(np.int64)),
            "score": pa.array(np.concatenate([np.empty(0), *(scores for _, _, scores in found)]))})

    keys = ["_dim", "_block", "_queries"]
    found = (left.withColumn("_block", F.col("_block").cast("int")).groupBy(*keys)
             .cogroup(right.withColumn("_queries", F.col("_queries").cast("int")).groupBy(*keys))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Exact centroid clustering with zone maps along a Hilbert curve.

Vectors are put in the order of a Hilbert curve through their main directions
and cut into blocks.  Each block keeps the box around its vectors, their
number and their sum.  A round first compares the centroids with the box: a
centroid that is farther than another from every point of the box can't win a
vector in it.  Only the remaining candidates are compared with the vectors,
and a block with a single candidate is added to it as a whole.

All arithmetic is on integers, so results don't depend on how the table is
partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.session import fresh_dir

BLOCK_ROWS = 512
SAMPLE_ROWS = 4_096
BLOCKS = "vec_ids array<bigint>, vectors array<bigint>, low array<bigint>, high array<bigint>, total array<bigint>"
RESULT = ("vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
          "centroid array<bigint>")


def has_finite(vector: Column | str, components: int) -> Column:
    """True for vectors of ``components`` components, all of them finite numbers."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(v) == components) & finite, F.lit(False))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of ``cells``, one row of coordinates below ``2 ** bits`` each.

    Cells next to each other on the curve differ by one in one coordinate.
    The coordinates times ``bits`` must fit in 63 bits.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrors of each level, coarse to fine
        below = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            exchange = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(mirrored, below, exchange)
            axis ^= exchange
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    carry = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        carry ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= carry
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


@dataclass
class Curve:
    """A Hilbert curve through the directions in which a sample of vectors spreads most."""

    centre: np.ndarray
    turn: np.ndarray
    spread: np.ndarray
    bits: int = 7

    @classmethod
    def fit(cls, sample: np.ndarray, axes: int = 8) -> Curve:
        centre = sample.mean(axis=0)
        spread, turn = np.linalg.eigh(np.atleast_2d(np.cov(sample.T, bias=True)))
        spread, turn = spread[::-1][:axes], turn[:, ::-1][:, :axes]
        return cls(centre, turn, np.sqrt(np.maximum(spread, 0)) + 1e-12)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        side = 1 << self.bits
        place = (vectors - self.centre) @ self.turn / (6 * self.spread) + 0.5
        return hilbert_keys(np.clip(place * side, 0, side - 1), self.bits)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some point between ``low`` and ``high``, ascending.

    The difference of a point's squared distances to two centroids is linear
    in the point, so its largest value over the box is taken at a corner.
    """
    favourite = centroids[((centroids * 2 - (low + high)) ** 2).sum(axis=1).argmin()]
    lead = 2 * (centroids - favourite)
    behind = np.maximum(lead * low, lead * high).sum(axis=1) + (favourite**2).sum() - (centroids**2).sum(axis=1)
    return np.flatnonzero(behind >= 0)


def assign(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a block, ties to the smaller number, and its squared distance."""
    near = candidates(low, high, centroids)
    distances = np.stack([((vectors - centroids[c]) ** 2).sum(axis=1) for c in near], axis=1)
    best = distances.argmin(axis=1)
    return near[best], distances[np.arange(len(vectors)), best]


def to_blocks(vectors: DataFrame, scale: int, curve: Curve) -> DataFrame:
    """Whole-number vectors in blocks along the curve; equal vectors may be spread over many blocks."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curve.keys(_matrix(batch["embedding"], len(batch))) if len(batch) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=["vec_id", "embedding", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                whole = np.floor(scale * _matrix(part["embedding"], len(part)))
                if np.abs(whole).max(initial=0) * 4 * np.sqrt(whole.shape[1]) >= 2**31:
                    raise ValueError("vector components are too large for exact distances in 64 bits")
                whole = whole.astype(np.int64)
                sides = [whole.min(axis=0), whole.max(axis=0), whole.sum(axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())), _lists(whole.reshape(1, -1)),
                     *(_lists(side[None]) for side in sides)], names=["vec_ids", "vectors", "low", "high", "total"])

    return (vectors.mapInArrow(keyed, "vec_id bigint, embedding array<double>, key bigint")
            .withColumn("tie", F.monotonically_increasing_id())  # splits large groups of equal vectors
            .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("vec_id", "embedding")
            .mapInArrow(cut, BLOCKS))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """Ids, vectors, and low, high and total of each block."""
    for batch in batches:
        for i in range(len(batch)):
            ids = batch["vec_ids"][i].values
            sides = [batch[name][i].values.to_numpy() for name in ("low", "high", "total")]
            yield ids, batch["vectors"][i].values.to_numpy().reshape(len(ids), -1), sides


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # the last column counts vectors
        for _, vectors, (low, high, total) in _blocks(batches):
            near = candidates(low, high, centroids)
            if len(near) == 1:
                totals[near[0]] += [*total, len(vectors)]
                continue
            cluster, _ = assign(vectors, low, high, centroids)
            for c in np.unique(cluster):
                mine = vectors[cluster == c]
                totals[c] += [*mine.sum(axis=0), len(mine)]
        cluster, axis = np.indices(totals.shape, dtype=np.int32)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "axis": axis.ravel(), "total": totals.ravel()})

    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for cluster, axis, total in (blocks.mapInArrow(sums, "cluster int, axis int, total bigint")
                                 .groupBy("cluster", "axis").agg(F.sum("total")).collect()):
        totals[cluster, axis] = total
    held = totals[:, -1:]
    return np.where(held > 0, totals[:, :-1] // np.maximum(held, 1), centroids)


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64,
                      scale: int = 1_024, seed: int = 3) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components count as ``floor(scale * x)``.  The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; each round moves
    them to the mean of their vectors, rounded down.  Returns

    ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``

    ``distance`` is squared and Euclidean, the inertias are its sums over the
    cluster and over all vectors, and ties go to the smaller cluster number.

    Only vectors of ``components`` finite components take part.  Repeated rows
    count each; a null id hashes as an empty one.  Fewer vectors than
    ``clusters`` start as many centroids as there are; an empty table gives no
    rows.  The curve is fitted on about ``SAMPLE_ROWS`` vectors, which affects
    speed only.  Components beyond about 2^26 / ``scale`` raise an error, as
    their distances don't fit in 64 bits.
    """
    spark = vectors.sparkSession
    kept = vectors.where(has_finite("embedding", components)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    starts = kept.orderBy(F.sha2(name, 256), "embedding").limit(clusters).select("embedding").collect()
    if not starts:
        return spark.createDataFrame([], RESULT)
    centroids = np.floor(scale * np.array([r["embedding"] for r in starts])).astype(np.int64)
    every = max(1, vectors.count() // SAMPLE_ROWS)
    sample = kept.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).limit(2 * SAMPLE_ROWS).select("embedding").collect()
    curve = Curve.fit(np.array([r["embedding"] for r in sample or starts]))

    folder = fresh_dir(spark, "clusters")
    to_blocks(kept, scale, curve).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held, (low, high, _) in _blocks(batches):
            cluster, distance = assign(held, low, high, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": cluster.astype(np.int32), "distance": distance})

    blocks.mapInArrow(nearest, "vec_id bigint, cluster int, distance bigint").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    found = spark.createDataFrame(described, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

"""Centroid clusters against plain k-means, and the curve and boxes they rest on."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from qualis.llm import clustering
from qualis.llm.queries import vector_clusters
from tests.conftest import write_tables

VECTORS = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(held: list[tuple], clusters: int, rounds: int = 10) -> Counter:
    whole = [(i, [int(np.floor(1_024 * float(np.float32(x)))) for x in v]) for i, v in held]
    named = sorted(whole, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in named[:clusters]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i], strict=True)] if i in groups else c for i, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in whole]
    inertia = Counter()
    for _, distance, cluster in found:
        inertia[cluster] += distance
    return Counter((i, c, d, inertia[c], inertia.total(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                   for i, d, c in found)


def test_clusters_equal_plain_rounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    # Made-up groups of vectors: tight ones, which whole blocks belong to, copies, and one between two groups.
    middles = rng.normal(size=(6, 64))
    held = [(i, (middles[i % 6] + rng.normal(size=64) * 0.02).tolist()) for i in range(240)]
    held += [(300 + i, held[0][1]) for i in range(60)] + [(7, held[7][1]), (None, held[3][1]), (400, ((middles[0] + middles[1]) / 2).tolist())]
    odd = [(500, None), (501, [1.0] * 63), (502, [None] + [1.0] * 63), (503, [float("nan")] + [0.0] * 63), (504, [float("inf")] * 64), (505, [])]
    rows = [(i, v, "x") for i, v in held + odd]
    got = vector_clusters(spark, write_tables(spark, tmp_path, {"embeddings": (rows, VECTORS)})).collect()
    assert Counter(map(tuple, got)) == plain_clusters(held, 8)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(i, [float(i), 0.0], "x") for i in range(3)], VECTORS)
    got = clustering.centroid_clusters(table, clusters=8, components=2).collect()
    assert sorted(r["vec_id"] for r in got) == [0, 1, 2] and all(r["distance"] == 0 for r in got)
    empty = clustering.centroid_clusters(table.limit(0), components=2)
    assert empty.columns == clustering.centroid_clusters(table, components=2).columns and empty.count() == 0
    with pytest.raises(Exception, match="too large for exact distances"):
        clustering.centroid_clusters(spark.createDataFrame([(1, [1e30, 0.0], "x")], VECTORS), components=2)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_and_moves_by_one(axes, bits):
    cells = np.indices([2**bits] * axes).reshape(axes, -1).T
    keys = clustering.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_never_rule_out_the_nearest_centroid():
    rng = np.random.default_rng(9)
    ruled_out = 0
    for _ in range(300):
        centroids, block = rng.integers(-40, 40, (9, 3)), rng.integers(-8, 8, (20, 3)) + rng.integers(-40, 40, 3)
        near = clustering.candidates(block.min(axis=0), block.max(axis=0), centroids)
        distances = ((block[:, None] - centroids) ** 2).sum(axis=2)
        assert set(np.flatnonzero((distances == distances.min(axis=1, keepdims=True)).any(axis=0))) <= set(near)
        ruled_out += 9 - len(near)
    assert ruled_out > 900

"""Numbers seen are kept as ranges, and repeated deliveries are left out."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qualis.streaming import ranges
from qualis.streaming.sinks import run_available

NONE = np.array([], dtype=np.int64)


@given(st.lists(st.lists(st.integers(-5, 40), max_size=12), max_size=8))
def test_ranges_equal_a_set(batches):
    starts, stops, seen = NONE, NONE, set()
    for batch in batches:
        starts, stops, new = ranges.absorb(starts, stops, np.array(batch, dtype=np.int64))
        for number, is_new in zip(batch, new, strict=True):
            assert is_new == (number not in seen)
            seen.add(number)
        assert {n for a, b in zip(starts, stops, strict=True) for n in range(a, b + 1)} == seen
        assert (starts[1:] > stops[:-1] + 1).all()  # ranges that touch are one


def test_numbers_without_gaps_need_one_range():
    numbers = np.random.default_rng(3).permutation(50_000)
    starts, stops = NONE, NONE
    for part in np.split(numbers, 50):
        starts, stops, new = ranges.absorb(starts, stops, part)
        assert new.all()
    assert (starts.tolist(), stops.tolist()) == ([0], [49_999])


def test_repeats_are_left_out_across_blocks_and_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "BLOCK_BITS", 4)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = spark.range(100).select((F.col("id") % 2).alias("sender"), (F.col("id") / 2).cast("int").alias("number"),
                                   F.when(F.col("id") > 5, F.col("id").cast("string")).alias("note"))

    def run():
        stream = spark.readStream.schema(rows.schema).parquet(f"{landing}/*")
        run_available(ranges.first_deliveries(stream, "sender", "number"), f"{out}/checkpoint",
                      lambda df, i: df.write.mode("overwrite").parquet(f"{out}/rows/batch={i}"))

    rows.where("number < 30").write.parquet(f"{landing}/a")
    run()
    rows.where("number >= 20").union(rows.where("number > 40")).write.parquet(f"{landing}/b")
    run()
    assert sorted(spark.read.parquet(f"{out}/rows").drop("batch").collect(), key=str) == sorted(rows.collect(), key=str)

"""Order-dependent aggregates over a whole table without a single-task window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.session import materialize


def _before(df: DataFrame, order: list[str], value: str, name: str, aggregate: Callable[[str], Column],
            both: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: the aggregate of ``value`` over all rows before each one.

    The table is range-partitioned on ``order`` and frozen; each range is
    scanned by its own window, and the aggregates of all earlier ranges (one
    row per range) are carried in through a broadcast join.  ``order`` must be
    unique.
    """
    frozen = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = frozen.groupBy("_part").agg(aggregate(value).alias("_all"))
    # One row per range partition, so this window's single task is small.
    earlier = parts.select("_part", aggregate("_all").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    return (frozen.withColumn("_local", aggregate(value).over(within)).join(F.broadcast(earlier), "_part")
            .withColumn(name, both(F.col("_local"), F.col("_earlier"))).drop("_part", "_local", "_earlier"))


def max_before(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value_col`` over all rows with a smaller ``order_col``, null for the first."""
    return _before(df, [order_col], value_col, name, F.max, F.greatest)


def sum_before(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each one, 0 for the first."""
    return _before(df, order, value, name, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))

"""Exact positional numbering of a large table under a total order.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task.  Here the table is range-partitioned and sorted instead, its
partition layout is frozen by a checkpoint, each partition is counted, and a
row's position is its partition's offset plus its index inside the partition.
Only one row per partition ever meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique column) so positions
    are reproducible.
    """
    frozen = materialize(df.orderBy(*order))
    tagged = (frozen
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_row"))
            .drop("_part", "_row", "_offset"))

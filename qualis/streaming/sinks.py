"""Idempotent micro-batch sinks on shared storage.

``BatchLog`` stores each micro-batch in its own folder.  Readers take every row
(an append log), the row of each key from the newest batch that wrote it (an
upsert log), the sum of each key's values (a log of increments), or whatever
``merge`` makes of all rows (one row for each key).  ``settle`` keeps what they
get as one table, so that later reads need not go through every batch ever
written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class BatchLog:
    def __init__(self, path: str, keys: list[str] | None = None, added: str | None = None,
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.added = added
        self.merge = merge
        self.newest = f"{self.path}-newest"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; rewriting the same ``batch_id`` replaces it."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """True if ``batch_id`` was written to its end, be it settled since."""
        return batch_id in self._finished(spark, self.path) or batch_id <= max(self._finished(spark, self.newest), default=batch_id - 1)

    def _finished(self, spark: SparkSession, folder: str) -> list[int]:
        """The batches written to their end in ``folder``, in order."""
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
        found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
        return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found)

    def settle(self, spark: SparkSession) -> None:
        """Write the newest row or the sum of each key as one table, from which later reads start.

        For a stream that stopped after its last batch: no batch so far is
        ever written again, and their folders may be deleted.
        """
        last = self._finished(spark, self.path)[-1:]
        if last and last != self._finished(spark, self.newest)[-1:]:
            self.read(spark).write.mode("overwrite").parquet(f"{self.newest}/batch_id={last[0]}")

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        settled = self._finished(spark, self.newest) if self.keys else []
        if settled:
            table = reader.parquet(f"{self.newest}/batch_id={settled[-1]}")
            if max(self._finished(spark, self.path), default=settled[-1]) <= settled[-1]:
                return table  # no batch since, or none left
        try:
            rows = reader.parquet(self.path)
        except AnalysisException as error:  # nothing written yet; any other failure is the caller's to see
            if schema is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)
        if not self.keys:
            return rows.drop("batch_id")
        if settled:
            rows = rows.where(F.col("batch_id") > settled[-1]).unionByName(table.withColumn("batch_id", F.lit(settled[-1])))
        if self.merge:
            return self.merge(rows.drop("batch_id"))
        if self.added:
            return rows.groupBy(*self.keys).agg(F.sum(self.added).cast(rows.schema[self.added].dataType).alias(self.added))
        # Newest version of each key; a key's versions are few (one per batch since the last settling).
        w = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        return rows.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v", "batch_id")


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now, then stop; state and offsets live in ``checkpoint``."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch).trigger(availableNow=True).start())
    q.awaitTermination()

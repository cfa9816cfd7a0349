"""Reading the parquet tables of a table folder.

A table folder holds one parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.session import materialize, ship_package

BROADCAST_IDS = 5_000_000
QUESTION_COLUMNS = ["Id", "Title", "Body", "Tags", "CreationDate", "Y"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as stored; jobs start here, so the executors get the package first."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that yields fewer partitions than the cluster has cores.

    A question table stored as a few large row groups would otherwise be
    tokenized by a few tasks; a table already split into many partitions
    (every table at scale) is returned unchanged.  Scans are split down to
    ``spark.sql.files.openCostInBytes`` (4 MB) for each core, so what is
    shuffled here is at most that much for each core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def questions_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One question table read with the explicit question schema, spread over the cluster's cores."""
    return spread(_stored_questions(spark, tables_dir, name))


def _stored_questions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from qualis.sources.files import QUESTION_SCHEMA
    ship_package(spark)
    return spark.read.schema(QUESTION_SCHEMA).parquet(table_path(tables_dir, name))


def _both_tables(split: str | None, read: Callable[[str, str], DataFrame]) -> DataFrame:
    """The training and/or validation table, read by ``read(name, tag)``."""
    parts = [read(name, tag) for name, tag in (("train_questions", "train"), ("valid_questions", "valid")) if split in (None, tag)]
    return reduce(DataFrame.unionByName, parts)


def question_rows(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """All rows of the training and/or validation question tables, tagged with ``split``.

    ``split`` is ``'train'``, ``'valid'`` or ``None`` for both.  Rows are kept
    as stored: repeated rows stay repeated, so callers decide how to count them.
    """
    return _both_tables(split, lambda name, tag: questions_table(spark, tables_dir, name)
                        .select(F.lit(tag).alias("split"), *QUESTION_COLUMNS))


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word table ``(line_no, word)``."""
    return read_table(spark, tables_dir, "stop_words").select("line_no", "word")


def distinct_question_rows(spark: SparkSession, tables_dir: str, split: str | None = None, spread_scan: bool = False) -> DataFrame:
    """One row per ``(split, Id)`` with ``copies``, the number of stored rows of that question.

    Stored rows sharing an Id are exact copies, so the first one stands for the
    question.  Ids are counted on their own, and of the repeated ones the place
    of the first row is sent to every task, so no text is shuffled.  Only if
    more than ``BROADCAST_IDS`` ids are repeated are rows joined by their id.
    ``spread_scan`` is for heavy work on the text (see :func:`spread`).
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    rows = _both_tables(split, lambda name, tag: _stored_questions(spark, tables_dir, name)
                        .select(F.lit(tag).alias("split"), *QUESTION_COLUMNS, place))
    repeated = materialize(rows.groupBy("split", "Id").agg(F.count(F.lit(1)).alias("copies"), F.min("_place").alias("_first"))
                           .where("copies > 1"))
    few = repeated.count() <= BROADCAST_IDS
    return ((spread(rows) if spread_scan else rows).join(F.broadcast(repeated) if few else repeated, ["split", "Id"], "left")
            .where(F.col("_first").isNull() | (F.col("_first") == F.col("_place")))
            .select("split", *QUESTION_COLUMNS, F.coalesce("copies", F.lit(1)).alias("copies")))

"""File inputs: question CSV exports and stop-word text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from qualis.sources.csv_files import read_csv

QUESTION_SCHEMA = StructType([
    StructField("Id", LongType()),
    StructField("Title", StringType()),
    StructField("Body", StringType()),
    StructField("Tags", StringType()),
    StructField("CreationDate", TimestampNTZType()),
    StructField("Y", StringType()),
])
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
VALID_LABELS = ["HQ", "LQ_EDIT", "LQ_CLOSE"]


def read_question_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of question CSV files with the explicit question schema (no inference), large files by many tasks."""
    return read_csv(spark, folder, QUESTION_SCHEMA, {"timestampNTZFormat": CSV_TIMESTAMP})


def load_question_files(spark: SparkSession, train_dir: str, valid_dir: str, out_dir: str) -> DataFrame:
    """Read both CSV folders, drop exact repeats, quarantine unknown classes, write the clean table.

    Writes ``out_dir/questions`` (clean rows with ``split``) and
    ``out_dir/quarantine`` (rows whose ``Y`` is missing or not a known class),
    and returns the clean table read back.
    """
    parts = [read_question_csv(spark, d).withColumn("split", F.lit(s)) for s, d in (("train", train_dir), ("valid", valid_dir))]
    rows = parts[0].unionByName(parts[1]).dropDuplicates()
    known = F.coalesce(F.col("Y").isin(VALID_LABELS), F.lit(False))
    cols = ["split", "Id", "Title", "Body", "Tags", "CreationDate", "Y"]
    rows = rows.select(*cols, known.alias("_known")).persist()
    rows.where("_known").drop("_known").write.mode("errorifexists").parquet(f"{out_dir}/questions")
    rows.where("NOT _known").drop("_known").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    rows.unpersist()
    return spark.read.parquet(f"{out_dir}/questions")


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a stop-word file: ``line_no`` (from 1), ``word`` as written, ``usable``.

    The file is read whole (a stop-word list is small) and split on line
    feeds, so empty lines and edge spaces survive, an empty last line too.  ``usable`` marks entries
    that can equal an ASCII word token once lowercased.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split("value", "\n", -1)).alias("i", "word"))
    return lines.select((F.col("i") + 1).cast("int").alias("line_no"), "word",
                        F.lower(F.col("word")).rlike("^[a-z0-9_]+\\z").alias("usable"))

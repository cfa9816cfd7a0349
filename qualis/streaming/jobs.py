"""The streaming jobs.  Each takes a streaming source path and an output folder.

``out_dir`` holds ``checkpoint/`` (offsets and state) and the sink folders;
running a job again with the same ``out_dir`` resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions import text as T
from qualis.operators import runlogs as R
from qualis.streaming.ranges import first_deliveries
from qualis.streaming.sinks import BatchLog, run_available


def source(spark: SparkSession, path: str, like: str, max_files: int | None = None) -> DataFrame:
    """Stream the parquet files under ``path`` with the schema of the table at ``like``.

    ``path`` is a folder or a glob; new files must land in a folder it
    matches (the file source does not descend into deeper folders).
    """
    schema = spark.read.parquet(like).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def word_counts(spark: SparkSession, questions: DataFrame, out_dir: str) -> DataFrame:
    """Running ASCII token counts over arriving question rows (repeats count)."""
    toks = questions.select(F.explode(T.ascii_tokens(T.question_text())).alias("term"))
    counts = toks.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    sink = BatchLog(f"{out_dir}/counts", ["term"])
    run_available(counts, f"{out_dir}/checkpoint", sink.write, "update")
    sink.settle(spark)
    return sink.read(spark, "term string, count bigint")


def daily_class_counts(spark: SparkSession, questions: DataFrame, out_dir: str) -> DataFrame:
    """Distinct question Ids per creation day and class, however late a row arrives.

    The stream is deduplicated on ``Id`` (state keeps every Id seen, so a copy
    arriving much later is still recognised; no watermark may drop late rows).
    Each micro-batch then adds the counts of its first-seen Ids.
    """
    firsts = questions.dropDuplicates(["Id"])
    sink = BatchLog(f"{out_dir}/increments")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        inc = df.groupBy(F.to_date("CreationDate").alias("day"), F.col("Y").alias("label")) \
            .agg(F.count(F.lit(1)).alias("n"))
        sink.write(inc, batch_id)

    run_available(firsts, f"{out_dir}/checkpoint", on_batch)
    inc = sink.read(spark, "day date, label string, n bigint")
    return inc.groupBy("day", "label").agg(F.sum("n").cast("bigint").alias("n"))


def score_stream(spark: SparkSession, questions: DataFrame, out_dir: str, scorer) -> DataFrame:
    """Score first-seen question Ids with ``scorer`` (a batch function of a question DataFrame).

    The model behind ``scorer`` is fitted before the stream starts; each
    micro-batch is scored as an ordinary DataFrame and appended.
    """
    firsts = questions.dropDuplicates(["Id"])
    sink = BatchLog(f"{out_dir}/predictions")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        sink.write(scorer(df), batch_id)

    run_available(firsts, f"{out_dir}/checkpoint", on_batch)
    return sink.read(spark, "Id bigint, label string, prediction string, prediction_index int")


def added_counts(spark: SparkSession, known: DataFrame, arriving: DataFrame, out_dir: str,
                 count: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The counts ``(label, term, n)`` that ``count`` takes of ``known`` rows, counted once, and of all arriving ones."""
    sink = BatchLog(f"{out_dir}/counts", ["label", "term"], added="n")
    if not sink.has(spark, -1):
        sink.write(count(known), -1)
    run_available(arriving, f"{out_dir}/checkpoint", lambda df, batch_id: sink.write(count(df), batch_id))
    sink.settle(spark)
    return sink.read(spark)


def stage_log_files(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Parse arriving stage-log files; invalid files go to ``quarantine`` with their reason."""
    stages = BatchLog(f"{out_dir}/stages")
    quarantine = BatchLog(f"{out_dir}/quarantine")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.select("path", "run_id", "content").persist()
        stages.write(R.parse_stage_logs(df), batch_id)
        quarantine.write(R.stage_file_status(df).where("NOT valid").drop("valid"), batch_id)
        df.unpersist()

    run_available(files, f"{out_dir}/checkpoint", on_batch)
    return stages.read(spark)


def process_log_files(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Parse arriving process-log files; invalid files go to ``quarantine`` with their reason."""
    procs = BatchLog(f"{out_dir}/processes")
    quarantine = BatchLog(f"{out_dir}/quarantine")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.select("path", "run_id", "content").persist()
        procs.write(R.parse_process_logs(df), batch_id)
        quarantine.write(R.process_file_status(df).where("NOT valid").drop("valid"), batch_id)
        df.unpersist()

    run_available(files, f"{out_dir}/checkpoint", on_batch)
    return procs.read(spark)


def merge_stage_entries(entries: DataFrame) -> DataFrame:
    """One entry per ``(run_id, stage)`` from entries of different calls, the last call winning."""
    return entries.groupBy("run_id", "stage").agg(
        F.min("first_seq").alias("first_seq"), F.sum("calls").alias("calls"),
        F.max_by("last", F.col("last.call_seq")).alias("last"), F.max("last_logged_at").alias("last_logged_at"))


def compact_stage_calls(spark: SparkSession, calls: DataFrame, out_dir: str) -> DataFrame:
    """Upsert arriving stage calls into one entry per ``(run_id, stage)``, the last call winning.

    A call delivered again, however late, is recognised by its number and left
    out; state holds the ranges of the numbers seen.  Each micro-batch adds the
    entries of its own calls, so a run with very many calls is merged from
    small partial entries.
    """
    sink = BatchLog(f"{out_dir}/stages", ["run_id", "stage"], merge=merge_stage_entries)
    once = first_deliveries(calls.select("run_id", "call_seq", "stage", "before", "after", "duration_s",
                                         F.unix_micros("logged_at").alias("logged")), "run_id", "call_seq")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        sink.write(merge_stage_entries(df.select(
            "run_id", "stage", F.col("call_seq").alias("first_seq"), F.lit(1).cast("bigint").alias("calls"),
            F.struct("call_seq", "before", "after", "duration_s").alias("last"),
            F.timestamp_micros("logged").alias("last_logged_at"))), batch_id)

    run_available(once, f"{out_dir}/checkpoint", on_batch)
    sink.settle(spark)
    return sink.read(spark).select("run_id", "stage", "first_seq", "calls", "last.*", "last_logged_at")


def run_progress(spark: SparkSession, calls: DataFrame, out_dir: str) -> DataFrame:
    """One progress row per run, from the stage entries that ``compact_stage_calls`` keeps up to date."""
    return compact_stage_calls(spark, calls, out_dir).groupBy("run_id").agg(
        F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("stages"),
        F.max_by("stage", "call_seq").alias("last_stage"), F.sum("duration_s").alias("total_s"),
        F.max("last_logged_at").alias("last_logged_at"))

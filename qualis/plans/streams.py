"""Streaming jobs over a table folder, run until the available input is consumed.

Each query reads its table as a file stream and writes into ``out_dir``
(by default a new folder under the shared checkpoint folder).  Calling a job
again with the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.operators import features as FT
from qualis.operators import multinomial as NB
from qualis.operators.runlogs import single_json_value
from qualis.plans import classify, saved
from qualis.session import fresh_dir
from qualis.sources.tables import question_rows, stop_words, table_path
from qualis.streaming import jobs as J


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a table's parquet files; a pattern for just its name lets one file or a folder of files be streamed."""
    path = table_path(tables_dir, name)
    return J.source(spark, f"{path[:-1]}[{path[-1]}]", path, max_files)


def stream_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "stream_word_counts")
    return J.word_counts(spark, table_stream(spark, tables_dir, "train_questions"), out_dir)


def stream_daily_class_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "stream_daily_class_counts")
    return J.daily_class_counts(spark, table_stream(spark, tables_dir, "train_questions"), out_dir)


def multinomial_scorer(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """A batch scorer for question rows from the model saved in ``model_dir``.

    Without ``model_dir`` the smoothing-1 model is fitted on the training
    table and saved first.
    """
    if model_dir is None:
        model_dir = fresh_dir(spark, "multinomial-model")
        fit = classify.holdout_fit(spark, tables_dir, valid=False)
        saved.save_model(fit.models, fit.labels, 1.0, model_dir)
    model = saved.load_model(spark, model_dir)
    words = FT.word_list(stop_words(spark, tables_dir), lowercase=True)
    return lambda rows: saved.predict(rows, model, words).drop("probability")


def stream_score_questions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           model_dir: str | None = None) -> DataFrame:
    """Score validation questions as they arrive, with a saved model if ``model_dir`` names one."""
    out_dir = out_dir or fresh_dir(spark, "stream_score_questions")
    scorer = multinomial_scorer(spark, tables_dir, model_dir)
    return J.score_stream(spark, table_stream(spark, tables_dir, "valid_questions"), out_dir, scorer)


def update_model_from_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add newly labelled questions from a stream to the smoothing-1 model of the training questions.

    The model is saved as token and question counts per class, of all terms,
    so that terms and classes can still enter it.  The training table is read
    only if ``out_dir`` has no finished counts of it.  Returns the columns of
    ``fit_multinomial_model``.
    """
    out_dir = out_dir or fresh_dir(spark, "update_model_from_stream")
    words = FT.word_list(stop_words(spark, tables_dir), lowercase=True)

    def count(rows: DataFrame) -> DataFrame:
        return saved.class_counts(FT.ascii_documents(rows.withColumn("split", F.lit("train")), words))

    counts = J.added_counts(spark, question_rows(spark, tables_dir, "train"),
                            table_stream(spark, tables_dir, "valid_questions"), out_dir, count)
    labels, models = saved.model_from_counts(counts)
    return NB.log_theta_table(models, labels, 1.0)


def stream_stage_log_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "stream_stage_log_files")
    stages = J.stage_log_files(spark, table_stream(spark, tables_dir, "stage_logs"), out_dir)
    return stages.select("run_id", "stage_pos", "stage", "duration_s", "before", "after")


def stream_process_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "stream_process_logs")
    procs = J.process_log_files(spark, table_stream(spark, tables_dir, "process_logs"), out_dir)
    return procs.select("path", "pos", "run_id", "pid", "name", "sampled_at", "created_at", "cpu_pct", "mem_gib")


def _compacted(spark: SparkSession, tables_dir: str, out_dir: str | None) -> DataFrame:
    from pyspark.sql import Window
    out_dir = out_dir or fresh_dir(spark, "compact_stage_calls")
    table = J.compact_stage_calls(spark, table_stream(spark, tables_dir, "stage_calls"), out_dir)
    w = Window.partitionBy("run_id").orderBy("first_seq")  # one run's stages
    return table.withColumn("stage_pos", F.row_number().over(w).cast("int"))


def compact_stage_calls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream stage calls into a run-by-stage upsert table and write one JSON stage log per run."""
    out_dir = out_dir or fresh_dir(spark, "compact_stage_calls")
    t = _compacted(spark, tables_dir, out_dir)
    write_stage_logs(stage_log_documents(t), f"{out_dir}/stage_logs")
    return t.select("run_id", "stage", "stage_pos", "call_seq", "calls", "before", "after", "duration_s")


def stage_log_documents(compacted: DataFrame) -> DataFrame:
    """``(run_id, content)``: each run's stage log, keys in ``stage_pos`` order.

    A snapshot that is valid JSON is embedded as JSON; any other delivered
    text is embedded as a JSON string.  Entries are assembled per run (a run
    has a bounded number of stages).
    """
    def snap(c: str):
        ok = single_json_value(F.col(c)).isNotNull() & F.col(c).rlike(r"^\s*\{")
        return F.when(ok, F.col(c)).otherwise(F.to_json(F.array(F.col(c))).substr(F.lit(2), F.length(F.to_json(F.array(F.col(c)))) - 2))

    entry = F.concat(F.to_json(F.array("stage")).substr(F.lit(2), F.length(F.to_json(F.array("stage"))) - 2),
                     F.lit(": ["), snap("before"), F.lit(", "), snap("after"), F.lit(", "),
                     F.col("duration_s").cast("string"), F.lit("]"))
    per = compacted.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("stage_pos", entry.alias("e")))).alias("es"))
    return per.select("run_id", F.concat(F.lit("{"), F.array_join(F.transform("es", lambda x: x["e"]), ", "),
                                         F.lit("}")).alias("content"))


def write_stage_logs(docs: DataFrame, folder: str) -> None:
    """One JSON file per run: ``folder/run_id=<id>/part-*.txt``."""
    docs.repartition("run_id").write.mode("overwrite").partitionBy("run_id").text(folder)


def export_stage_logs_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "export_stage_logs_json")
    docs = stage_log_documents(_compacted(spark, tables_dir, out_dir))
    write_stage_logs(docs, f"{out_dir}/stage_logs")
    written = spark.read.text(f"{out_dir}/stage_logs", wholetext=True)  # a snapshot may hold line feeds
    return written.select(F.col("run_id").cast("bigint"), F.regexp_replace("value", "\n\\z", "").alias("content"))


def stream_run_progress(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "stream_run_progress")
    return J.run_progress(spark, table_stream(spark, tables_dir, "stage_calls"), out_dir)

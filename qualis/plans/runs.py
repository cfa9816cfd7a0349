"""Run-log jobs over the ``stage_logs``, ``process_logs`` and ``runs`` tables.

Every figure is derived per run, so work is grouped by ``run_id`` (or by
file) and any number of runs can be analysed together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualis.operators import runlogs as R
from qualis.operators.ranking import with_position
from qualis.session import fresh_dir, materialize
from qualis.sources.tables import read_table


def _stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stage_logs").select("path", "run_id", "content")


def _process_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "process_logs").select("path", "run_id", "content")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "runs")


def parse_stage_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stages of valid stage-log files, written to ``out_dir/stages``; invalid files go to ``out_dir/quarantine``.

    ``out_dir`` defaults to a new folder under the shared folder.
    """
    files = _stage_files(spark, tables_dir)
    out_dir = out_dir or fresh_dir(spark, "stage-logs")
    R.parse_stage_logs(files).write.mode("errorifexists").parquet(f"{out_dir}/stages")
    (R.stage_file_status(files).where("NOT valid").drop("valid")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return spark.read.parquet(f"{out_dir}/stages")


def stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = R.parse_stage_logs(_stage_files(spark, tables_dir))
    total = F.sum("duration_s").over(Window.partitionBy("run_id"))  # a run's stages: one small window
    return s.select("run_id", "stage_pos", "stage", "duration_s", total.alias("run_total_s"))


def stage_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = R.parse_stage_logs(_stage_files(spark, tables_dir))
    return s.select("run_id", "stage_pos", "stage", F.col("after.cpu_pct").alias("cpu_pct"),
                    F.col("after.mem_available_gib").alias("mem_available_gib"))


def stage_cpu_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = R.parse_stage_logs(_stage_files(spark, tables_dir))
    return s.select("run_id", "stage_pos", "stage", "duration_s",
                    (F.col("after.cpu_time_s") - F.col("before.cpu_time_s")).alias("cpu_s"))


def stage_log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual stages of its engine that each valid stage log lacks, to find runs that stopped early.

    Runs of engines without a list of usual stages are left out.
    """
    files = _stage_files(spark, tables_dir).where(R.stage_log_valid(F.col("content")))
    stages = F.map_keys(F.from_json("content", "map<string,variant>"))
    usual = F.create_map(*[x for engine, names in R.USUAL_STAGES.items()
                           for x in (F.lit(engine), F.array(*map(F.lit, names)))])
    runs = (_runs(spark, tables_dir).select("run_id", "engine", F.try_element_at(usual, F.col("engine")).alias("usual"))
            .where("usual IS NOT NULL"))
    return (files.select("path", "run_id", stages.alias("stages")).join(runs, "run_id")
            .select("path", "run_id", "engine", F.array_except("usual", "stages").alias("missing"),
                    F.try_element_at("stages", F.lit(-1)).alias("last_stage"),
                    (~F.array_contains("stages", F.element_at("usual", -1))).alias("stopped_early")))


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with a valid stage log: stage count, total, costliest stage, CPU peak, memory range."""
    files = _stage_files(spark, tables_dir)
    valid = files.where(R.stage_log_valid(F.col("content"))).select("run_id")
    s = R.parse_stage_logs(files)
    per = s.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_stages"), F.sum("duration_s").alias("total_s"),
        F.max_by("stage", F.struct(F.col("duration_s"), -F.col("stage_pos"))).alias("costliest_stage"),
        F.max("after.cpu_pct").alias("peak_cpu_pct"),
        F.min("after.mem_available_gib").alias("min_mem_available_gib"),
        F.max("after.mem_available_gib").alias("max_mem_available_gib"))
    runs = _runs(spark, tables_dir).select("run_id", "engine", "engine_version")
    out = valid.join(per, "run_id", "left").join(runs, "run_id", "left")
    return out.select("run_id", "engine", "engine_version",
                      F.coalesce("n_stages", F.lit(0)).alias("n_stages"),
                      F.coalesce("total_s", F.lit(0.0)).alias("total_s"), "costliest_stage", "peak_cpu_pct",
                      "min_mem_available_gib", "max_mem_available_gib")


def compare_engines(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = compare_runs(spark, tables_dir)
    return r.groupBy("engine", "engine_version").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("total_s").alias("mean_total_s"),
        F.min("total_s").alias("min_total_s"), F.max("total_s").alias("max_total_s"),
        F.avg("n_stages").alias("mean_stages"))


def stage_time_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = R.parse_stage_logs(_stage_files(spark, tables_dir))
    s = s.withColumn("run_total", F.sum("duration_s").over(Window.partitionBy("run_id")))
    runs = _runs(spark, tables_dir).select("run_id", "engine", "engine_version")
    j = s.join(runs, "run_id", "left")
    g = j.groupBy("engine", "engine_version", "stage").agg(
        F.count_distinct("run_id").alias("runs"), F.avg("duration_s").alias("mean_s"),
        F.sum("duration_s").alias("d"), F.sum("run_total").alias("t"))
    return g.select("engine", "engine_version", "stage", "runs", "mean_s",
                    F.when(F.col("t") != 0, F.col("d") / F.col("t")).alias("share"))


def approx_stage_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of stage seconds per stage name, from a mergeable quantile sketch.

    ``percentile_approx`` returns observed values whose rank is within
    ``n / accuracy`` of the target; partial sketches merge across tasks.
    """
    s = R.parse_stage_logs(_stage_files(spark, tables_dir))
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("stage").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("stage", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def invalid_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = R.stage_file_status(_stage_files(spark, tables_dir))
    pr = R.process_file_status(_process_files(spark, tables_dir))
    return st.unionByName(pr).where("NOT valid").select("path", "run_id", "kind", "reason")


def parse_process_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Processes of valid process-log files, written to ``out_dir/processes``; invalid files to ``out_dir/quarantine``."""
    files = _process_files(spark, tables_dir)
    out_dir = out_dir or fresh_dir(spark, "process-logs")
    R.parse_process_logs(files).write.mode("errorifexists").parquet(f"{out_dir}/processes")
    (R.process_file_status(files).where("NOT valid").drop("valid")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return spark.read.parquet(f"{out_dir}/processes")


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.process_usage(R.parse_process_logs(_process_files(spark, tables_dir)), _runs(spark, tables_dir))


def _python_or_java(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.python_or_java(R.parse_process_logs(_process_files(spark, tables_dir)))


def process_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _usage(spark, tables_dir).drop("created_at", "sampled_at")


def process_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = _python_or_java(spark, tables_dir)
    is_py = F.col("name") == "python3.6"
    w = Window.partitionBy("path", is_py).orderBy("pos")  # one file's processes
    task = F.when(is_py, F.concat(F.col("name"), F.lit("-"), (F.row_number().over(w) - 1).cast("string"))) \
        .otherwise(F.col("name"))
    return u.select("path", "pos", "run_id", task.alias("task"), F.col("created_at").alias("start"),
                    F.col("sampled_at").alias("finish"))


def peak_process_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = _usage(spark, tables_dir)
    order = F.when(F.col("cpu_pct").isNotNull(),
                   F.struct(-F.col("cpu_pct"), F.col("sampled_at"), F.col("pid"), F.col("path"), F.col("pos")))
    return u.groupBy("run_id").agg(
        F.max("cpu_pct").alias("peak_cpu_pct"),
        F.min_by(F.struct("pid", "name"), order).alias("peak"),
        F.max("mem_gib").alias("peak_mem_gib"), F.max("threads").alias("peak_threads"),
        F.count_distinct("pid").alias("processes")
    ).select("run_id", "peak_cpu_pct", F.col("peak.pid").alias("peak_pid"), F.col("peak.name").alias("peak_name"),
             "peak_mem_gib", "peak_threads", "processes")


def max_concurrent_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest number of a run's Python/Java pids alive at one instant (closed intervals)."""
    known = _python_or_java(spark, tables_dir).where("created_at IS NOT NULL AND sampled_at IS NOT NULL")
    life = known.groupBy("run_id", "pid").agg(F.min("created_at").alias("s"), F.max("sampled_at").alias("e"))
    ev = life.select("run_id", F.explode(F.array(
        F.struct(F.col("s").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("d")),
        F.struct(F.col("e").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("d")))).alias("x")) \
        .select("run_id", "x.*")
    # Starts sort before ends at the same instant, so touching intervals overlap.
    w = Window.partitionBy("run_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    alive = ev.withColumn("alive", F.sum("d").over(w))
    return alive.groupBy("run_id").agg(
        F.max("alive").cast("int").alias("max_alive"),
        F.min_by("t", F.struct(-F.col("alive"), F.col("t"))).alias("at"))


def stage_cpu_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host CPU seconds per wall-clock second of each stage, per engine and version.

    Stages without ``Time on CPU`` in both snapshots, or with no duration,
    are left out.  ``runs`` counts runs contributing to the mean.
    """
    s = stage_cpu_time(spark, tables_dir).where(F.col("cpu_s").isNotNull() & (F.col("duration_s") > 0))
    eng = _runs(spark, tables_dir).select("run_id", "engine", "engine_version")
    j = s.join(eng, "run_id", "left")
    return j.groupBy("engine", "engine_version", "stage").agg(
        F.count_distinct("run_id").alias("runs"),
        F.avg(F.col("cpu_s") / F.col("duration_s")).alias("mean_cpu_per_s"),
        F.max(F.col("cpu_s") / F.col("duration_s")).alias("max_cpu_per_s"))


def slow_stages(spark: SparkSession, tables_dir: str, times: float = 2.0) -> DataFrame:
    """Stages that took more than ``times`` their usual time, logged in files or streamed.

    The usual time is the median over all entries of the same stage, engine and
    engine version.  Of a stage called more than once in a streamed run the
    last call counts.
    """
    files = R.parse_stage_logs(_stage_files(spark, tables_dir)).select(F.lit("file").alias("source"), "run_id", "stage", "duration_s")
    calls = read_table(spark, tables_dir, "stage_calls").groupBy("run_id", "stage").agg(F.max_by("duration_s", "call_seq").alias("duration_s"))
    engines = _runs(spark, tables_dir).select("run_id", "engine", "engine_version")
    stages = files.unionByName(calls.select(F.lit("stream").alias("source"), "run_id", "stage", "duration_s")).join(engines, "run_id", "left")
    group = ["stage", "engine", "engine_version"]
    ordered = materialize(with_position(stages, [F.asc(c) for c in (*group, "duration_s", "source", "run_id")], "at"))
    # The middle rows of each group, found by position: no group has to meet in one task.
    groups = ordered.groupBy(*group).agg(F.min("at").alias("start"), F.count("duration_s").alias("n"), F.count(F.lit(1)).alias("rows"))
    first = F.col("start") + F.col("rows") - F.col("n")  # nulls come first
    middle = F.array_distinct(F.array(first + F.floor((F.col("n") - 1) / 2), first + F.floor(F.col("n") / 2)))
    usual = (groups.where("n > 0").select("start", F.explode(middle).alias("at")).join(ordered.select("at", "duration_s"), "at")
             .groupBy("start").agg(F.avg("duration_s").alias("usual_s")))
    known = groups.join(usual, "start").select(*[F.col(c).alias(f"_{c}") for c in group], "usual_s")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    return (ordered.join(known, same).where(F.col("duration_s") > times * F.col("usual_s"))
            .select("source", "run_id", *group, "duration_s", "usual_s", F.try_divide("duration_s", "usual_s").alias("ratio"))
            .select("source", "run_id", "stage", "engine", "engine_version", "duration_s", "usual_s", "ratio"))

"""Stage logs and process logs: validation, parsing and derived series.

Stage log: one JSON object from stage name to ``[before, after, seconds]``,
keys in stage order; ``before``/``after`` are host snapshots whose values are
strings such as ``"12.80%"``, ``"7.15GiB"`` or ``"1 day, 0:00:01.5"``.

Process log: ``{"processes": [...]}`` with one object per process.

A file is valid only when its whole content is exactly one JSON value of the
right shape.  Strictness comes from parsing the content wrapped as the only
item of an array and as the only field of an object: text after the value
breaks at least one of them, also where it closes the other early.  Keys are then read with
``from_json`` into a map, which keeps their order in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.functions.numbers import duration_seconds, leading_decimal, seconds_between

NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
SNAPSHOT_FIELDS = [  # output field, JSON key, parser
    ("cpu_pct", "CPU in use", "decimal"),
    ("cpu_time_s", "Time on CPU", "duration"),
    ("mem_available_gib", "Memory in use", "decimal"),
    ("disk_used_pct", "Disk in use", "decimal"),
    ("disk_free_gib", "Disk free", "decimal"),
]
SNAPSHOT_TYPE = "struct<" + ",".join(f"{f}:double" for f, _, _ in SNAPSHOT_FIELDS) + ">"
# The stages that a complete run of each engine logs, in order.
USUAL_STAGES = {
    "spark": ["init_spark", "load_data", "clean_data", "preprocess_data", "init_bow", "build_bow", "transform_bow",
              "train", "predict", "evaluate"],
    "dask": ["load_data", "clean_data", "preprocess_data", "build_bow_model", "train_model"],
}
TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def single_json_value(content: Column) -> Column:
    """The content's only JSON value as a variant; null if empty, invalid or followed by more text."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), content, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"x":'), content, F.lit("}")))
    return F.when((F.size(items) == 1) & field.isNotNull(), items[0])


def is_blank(content: Column) -> Column:
    """Empty or only JSON white space (space, tab, line feed, carriage return)."""
    return F.coalesce(F.regexp_replace(content, "[ \t\n\r]", "") == "", F.lit(True))


def _field(v: Column, key: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, f"$['{key}']", kind)


def snapshot(v: Column) -> Column:
    """Parse one host snapshot object into numbers (null when missing or unreadable)."""
    parts = []
    for name, key, how in SNAPSHOT_FIELDS:
        raw = _field(v, key)
        parts.append((leading_decimal(raw) if how == "decimal" else duration_seconds(raw)).alias(name))
    return F.when(_is_object(v), F.struct(*parts))


def stage_log_valid(content: Column) -> Column:
    """True when ``content`` is exactly one JSON object whose every value is ``[object, object, number]``."""
    root = single_json_value(content)
    m = F.when(_is_object(root), F.from_json(content, "map<string,variant>"))
    checks = F.forall(F.map_values(m), lambda v: _stage_value_ok(v))
    return F.coalesce(_is_object(root) & checks, F.lit(False))


def stage_file_status(files: DataFrame) -> DataFrame:
    """``path, run_id, kind='stage', valid, reason`` for every stage-log file."""
    valid = stage_log_valid(F.col("content"))
    return files.select("path", "run_id", F.lit("stage").alias("kind"), valid.alias("valid"),
                        F.when(valid, F.lit(None)).when(is_blank(F.col("content")), "empty")
                        .otherwise("invalid").alias("reason"))


def _stage_value_ok(v: Column) -> Column:
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce((F.size(arr) == 3) & _is_object(arr[0]) & _is_object(arr[1])
                      & F.schema_of_variant(arr[2]).rlike(NUMERIC_VARIANT), F.lit(False))


def parse_stage_logs(files: DataFrame) -> DataFrame:
    """One row per stage of every valid stage-log file, in file order.

    Validity is a per-row expression, so invalid files are filtered where
    they are read; no join on the file path is needed.
    """
    good = files.where(stage_log_valid(F.col("content")))
    m = F.from_json("content", "map<string,variant>")
    e = good.select("run_id", F.posexplode(m).alias("pos", "stage", "value"))
    arr = F.try_variant_get(F.col("value"), "$", "array<variant>")
    return e.select("run_id", (F.col("pos") + 1).cast("int").alias("stage_pos"), "stage",
                    F.try_variant_get(arr[2], "$", "double").alias("duration_s"),
                    snapshot(arr[0]).alias("before"), snapshot(arr[1]).alias("after"))


def process_log_valid(content: Column) -> Column:
    """True when ``content`` is exactly one JSON object holding a ``processes`` array of objects."""
    root = single_json_value(content)
    procs = F.try_variant_get(root, "$.processes", "array<variant>")
    return F.coalesce(_is_object(root) & F.forall(procs, lambda p: _is_object(p)), F.lit(False))


def process_file_status(files: DataFrame) -> DataFrame:
    """``path, run_id, kind='process', valid, reason`` for every process-log file."""
    valid = process_log_valid(F.col("content"))
    return files.select("path", "run_id", F.lit("process").alias("kind"), valid.alias("valid"),
                        F.when(valid, F.lit(None)).when(is_blank(F.col("content")), "empty")
                        .otherwise("invalid").alias("reason"))


def parse_process_logs(files: DataFrame) -> DataFrame:
    """One row per listed process of every valid process-log file (filtered where read)."""
    good = files.where(process_log_valid(F.col("content")))
    procs = F.try_variant_get(F.parse_json("content"), "$.processes", "array<variant>")
    e = good.select("path", "run_id", F.posexplode(procs).alias("pos", "p"))
    p = F.col("p")

    def ts(key: str) -> Column:
        text = _field(p, key)
        return F.when(text.rlike(TIME), text.try_cast("timestamp_ntz"))

    return e.select(
        "path", "run_id", (F.col("pos") + 1).cast("int").alias("pos"),
        _field(p, "PID", "bigint").alias("pid"), _field(p, "Process name").alias("name"),
        ts("Current time").alias("sampled_at"), ts("Create time").alias("created_at"),
        duration_seconds(_field(p, "Uptime")).alias("uptime_s"),
        duration_seconds(_field(p, "Time on CPU")).alias("cpu_time_s"),
        leading_decimal(_field(p, "CPU in use")).alias("cpu_pct"),
        _field(p, "Nb of threads", "int").alias("threads"),
        leading_decimal(_field(p, "Memory in use")).alias("mem_pct"),
        leading_decimal(_field(p, "Memory_usage")).alias("mem_gib"))


def python_or_java(processes: DataFrame) -> DataFrame:
    return processes.where(F.col("name").contains("python") | F.col("name").contains("java"))


def process_usage(processes: DataFrame, runs: DataFrame) -> DataFrame:
    """Python and Java processes with uptime, CPU time and memory in GiB of host memory."""
    host = runs.select("run_id", "mem_total_gib")
    uptime = seconds_between(F.col("created_at"), F.col("sampled_at"))
    return (python_or_java(processes).join(host, "run_id", "left")
            .select("path", "pos", "run_id", "pid", "name", uptime.alias("uptime_s"), "cpu_time_s", "cpu_pct",
                    "threads", (F.col("mem_total_gib") * F.col("mem_pct") / 100).alias("mem_gib"),
                    "created_at", "sampled_at"))

"""Stage-log and process-log parsing on small invented files."""

from __future__ import annotations

import pytest

from qualis.operators import runlogs as R
from qualis.plans import runs
from tests.conftest import write_tables

# Invented host snapshots in the stage-log format.
SNAP_B = '{"CPU in use": "1.50%", "Memory in use": "8.00GiB", "Disk in use": "40.00%", "Disk free": "60.00GiB"}'
SNAP_A = ('{"CPU in use": "20.00%", "Time on CPU": "1 day, 0:00:01.5", "Memory in use": "7.50GiB", '
          '"Disk in use": "40.00%", "Disk free": "60.00GiB"}')
GOOD = '{"load": [%s, %s, 1.25], "train": [{}, {}, 3]}' % (SNAP_B, SNAP_A)
# Invented process snapshot in the process-log format.
PROC = ('{"processes": [{"PID": 100, "Process name": "python3.6", "Current time": "2024-01-01 10:02:00", '
        '"Create time": "2024-01-01 10:00:00", "Uptime": "0:02:00.250000", "CPU in use": "150.00%", '
        '"Time on CPU": "0:03:00", "Nb of threads": 4, "Memory in use": "6.25%", "Memory_usage": "1.00 GiB"}]}')


def files(spark, contents):
    return spark.createDataFrame([(f"f{i}", i, c) for i, c in enumerate(contents)], "path string, run_id bigint, content string")


def test_stage_log_rows(spark):
    rows = R.parse_stage_logs(files(spark, [GOOD])).orderBy("stage_pos").collect()
    assert [(r["stage_pos"], r["stage"], r["duration_s"]) for r in rows] == [(1, "load", 1.25), (2, "train", 3.0)]
    assert rows[0]["before"]["cpu_pct"] == 1.5 and rows[0]["before"]["cpu_time_s"] is None
    assert rows[0]["after"]["cpu_time_s"] == 86401.5 and rows[0]["after"]["mem_available_gib"] == 7.5


@pytest.mark.parametrize("content,reason", [
    ("", "empty"), ("   \n", "empty"), (GOOD + " tail", "invalid"), (GOOD[:-5], "invalid"),
    ('{"load": [{}, {}, "1.5"]}', "invalid"), ('{"load": [{}, 1.5]}', "invalid"), ("[1, 2]", "invalid"),
    (GOOD + GOOD, "invalid"),
])
def test_invalid_stage_logs(spark, content, reason):
    status = R.stage_file_status(files(spark, [content])).first()
    assert not status["valid"] and status["reason"] == reason
    assert R.parse_stage_logs(files(spark, [content])).count() == 0


@pytest.mark.parametrize("content", ["{}", "  " + GOOD + "\n"])
def test_valid_stage_logs(spark, content):
    assert R.stage_file_status(files(spark, [content])).first()["valid"]


def test_process_rows(spark):
    r = R.parse_process_logs(files(spark, [PROC])).first()
    assert (r["pos"], r["pid"], r["name"], r["threads"]) == (1, 100, "python3.6", 4)
    assert (r["uptime_s"], r["cpu_time_s"], r["cpu_pct"], r["mem_pct"], r["mem_gib"]) == (120.25, 180.0, 150.0, 6.25, 1.0)
    assert str(r["sampled_at"]) == "2024-01-01 10:02:00"


@pytest.mark.parametrize("content,valid", [
    ('{"processes": []}', True), (PROC, True), ('{"processes": [1]}', False), ('{"other": []}', False),
    ("", False), (PROC + "x", False),
])
def test_process_log_validity(spark, content, valid):
    assert R.process_file_status(files(spark, [content])).first()["valid"] == valid


def test_stage_log_gaps(spark, tmp_path):
    done = "{%s}" % ", ".join(f'"{s}": [{{}}, {{}}, 1]' for s in R.USUAL_STAGES["dask"])
    contents = ["{}", GOOD, done, done + "]}", done]  # GOOD has a stage outside the list
    engines = ["dask", "spark", "dask", "dask", "other"]
    folder = write_tables(spark, tmp_path, {
        "stage_logs": ([(f"f{i}", i, c) for i, c in enumerate(contents)], "path string, run_id bigint, content string"),
        "runs": (list(enumerate(engines)), "run_id bigint, engine string")})
    got = {r["path"]: tuple(r)[1:] for r in runs.stage_log_gaps(spark, folder).collect()}
    assert got == {
        "f0": (0, "dask", R.USUAL_STAGES["dask"], None, True),
        "f1": (1, "spark", [s for s in R.USUAL_STAGES["spark"] if s != "train"], "train", True),
        "f2": (2, "dask", [], "train_model", False)}

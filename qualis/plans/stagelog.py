"""Seconds per job stage, written in the stage-log format.

A stage log is one JSON object from stage name to ``[before, after,
seconds]``, keys in the order the stages first ran; a stage that runs again
keeps its place and takes the new values.  ``before`` and ``after`` are
snapshot objects; this recorder has no host sampler, so they hold only the
driver's wall-clock time.
"""

from __future__ import annotations

import json
import time
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StageLog:
    def __init__(self) -> None:
        self.entries: dict[str, list] = {}

    @contextmanager
    def stage(self, name: str):
        before = {"Wall clock": time.strftime("%Y-%m-%d %H:%M:%S")}
        t0 = time.perf_counter()
        try:
            yield
        finally:
            secs = time.perf_counter() - t0
            self.entries[name] = [before, {"Wall clock": time.strftime("%Y-%m-%d %H:%M:%S")}, secs]

    def to_json(self) -> str:
        return json.dumps(self.entries)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the log as a one-line text file into ``folder`` (shared storage)."""
        (spark.createDataFrame([(self.to_json(),)], "value string")
         .coalesce(1).write.mode("errorifexists").text(folder))

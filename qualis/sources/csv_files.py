"""CSV files with line breaks inside quotes, read by many tasks each.

A line break ends a record only outside quotes, so a task that starts in the
middle of a file must know whether it starts inside a quoted field.  Quotes
inside fields are doubled, so that is the case after an odd number of quotes.
One aggregation counts the quotes of every block of the files; their running
sums tell each block how it starts.  Tasks then join their own lines into
records.  Only the records that cross from one block into the next, one at most
for each, are put together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qualis.session import fresh_dir, materialize, ship_package

WHOLE, EDGE, FIRST = 0, 1, 2  # a record inside one block, part of one that crosses blocks, (the start of) a file's first
PIECES = "kind int, file int, block int, starts boolean, record string"
TIME = r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?$"


@dataclass
class Blocks:
    """Every block of the files in order: a number standing for it, its file, and whether it starts inside quotes."""

    keys: np.ndarray
    file: np.ndarray
    inside: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, lines: DataFrame) -> Blocks:
        """One row of a few bytes reaches the driver for each block, however large the blocks."""
        quotes = lines.groupBy("path", "at").agg(F.sum(F.regexp_count("value", F.lit('"'))).alias("quotes"))
        earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        rows = (quotes.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
                .withColumn("opens", F.row_number().over(Window.partitionBy("path").orderBy("at")) == 1)
                .orderBy("path", "at").select(F.xxhash64("path", "at").alias("key"), "inside", "opens").toArrow())
        inside, opens = (rows[c].to_numpy(zero_copy_only=False).astype(bool) for c in ("inside", "opens"))
        return cls(rows["key"].to_numpy(), np.cumsum(opens), inside, opens)

    def number(self, key: int) -> int:
        return int(np.flatnonzero(self.keys == key)[0])


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return zip(edges, edges[1:], strict=False)


def pieces(lines: DataFrame, blocks: Blocks, whole: bool) -> DataFrame:
    """The records inside single blocks if ``whole``, else the edges of the others and the first record of every file.

    A task sees the lines of its blocks in order.  ``starts`` marks the edge
    with which a record starts.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, inside, first, waiting = -1, False, False, []

        def edge() -> Iterator[pa.RecordBatch]:
            """What is left at the end of a block: a record goes on in the next one."""
            if waiting and not whole:
                yield piece(FIRST if first else EDGE, not continued, "\n".join(waiting))

        def piece(kind: int, starts: bool, record: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "kind": pa.array([kind], pa.int32()), "file": pa.array([blocks.file[block]], pa.int32()),
                "block": pa.array([block], pa.int32()), "starts": [starts], "record": [record]})

        key = continued = None
        for batch in batches:
            keys = batch["key"].to_numpy()
            for start, end in _runs(keys) if len(batch) else ():
                if keys[start] != key:
                    yield from edge()
                    key, block = keys[start], blocks.number(keys[start])
                    inside = continued = bool(blocks.inside[block])
                    first, waiting = bool(blocks.opens[block]), []
                values = batch["value"].slice(start, end - start)
                after = (np.cumsum(pc.count_substring(values, '"').to_numpy(zero_copy_only=False)) + inside) % 2
                ends = np.flatnonzero(after == 0) + 1  # a record ends with every line that ends outside quotes
                inside = bool(after[-1])
                if not len(ends):
                    waiting += values.to_pylist()
                    continue
                opening = "\n".join([*waiting, *values[:ends[0]].to_pylist()])
                if continued:
                    if not whole:
                        yield piece(EDGE, False, opening)
                elif first and not whole:
                    yield piece(FIRST, True, opening)
                if whole:
                    offsets = pa.array(ends, pa.int32())
                    records = pc.binary_join(pa.ListArray.from_arrays(offsets, values), "\n") if len(ends) > 1 else pa.array([], pa.string())
                    found = pa.concat_arrays([pa.array([opening] if not (continued or first) else [], pa.string()), records])
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.repeat(pa.scalar(WHOLE, pa.int32()), len(found)), "file": pa.nulls(len(found), pa.int32()),
                        "block": pa.nulls(len(found), pa.int32()), "starts": pa.nulls(len(found), pa.bool_()), "record": found})
                continued = first = False
                waiting = values[ends[-1]:].to_pylist()
        yield from edge()

    return lines.select(F.xxhash64("path", "at").alias("key"), "value").mapInArrow(join, PIECES)


def csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """``record``, one row for each record after the first of its file, and the distinct first records."""
    ship_package(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("at"))
    blocks = Blocks.of(lines)
    edges = pieces(lines, blocks, whole=False)
    # Records started so far in a file: a few short rows for each of its blocks meet in one task.
    # A file's first record comes before the one that starts at the end of the same block.
    started = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("file").orderBy("block", "starts", F.desc("kind")))
    joined = materialize(edges.withColumn("number", started).groupBy("file", "number")
                         .agg(F.max("kind").alias("kind"), F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"))
                         .select("kind", unended(F.array_join(F.col("parts.record"), "\n"))))
    headers = [r["record"] for r in joined.where(F.col("kind") == FIRST).select("record").distinct().limit(2).collect()]
    records = pieces(lines, blocks, whole=True).select(unended(F.col("record"))).unionByName(joined.where(F.col("kind") == EDGE).select("record"))
    return records.where("record <> ''"), headers


def unended(record: Column) -> Column:
    """``record`` without the carriage return of files that end lines with two characters."""
    return F.regexp_replace(record, "\r\\z", "").alias("record")


def inferred(rows: DataFrame, text: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` of strings with each column in the narrowest type that holds all its values.

    Whole numbers, decimal numbers, true and false, and times without zone are
    told apart; columns named in ``text``, and those without values, stay text.
    """
    def fits(column: str, kind: str) -> Column:
        value = F.col(column)
        good = value.try_cast(kind).isNotNull() & (value.rlike(TIME) if kind == "timestamp_ntz" else F.lit(True))
        return F.coalesce(F.bool_and(F.when(value.isNotNull(), good)), F.lit(False))

    kinds = ["bigint", "double", "boolean", "timestamp_ntz"]
    open_columns = [c for c in rows.columns if c not in text]
    if not open_columns:
        return rows
    fit = rows.agg(*[F.array(*[fits(f"`{c}`", kind) for kind in kinds]).alias(c) for c in open_columns]).first()
    found = {c: next((kind for kind, good in zip(kinds, fit[c], strict=True) if good), "string") for c in open_columns}
    return rows.select(*[F.col(f"`{c}`").cast(found.get(c, "string")).alias(c) for c in rows.columns])


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, options: dict | None = None,
             text: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV files with a header line, quoted fields over any number of lines, and doubled quotes.

    With a ``schema`` columns are taken by position; without one they are named
    by the header, which must then be the same in all files, and their types
    are found by :func:`inferred`, except for the columns in ``text``.  As that
    takes a pass of its own, the fields are first stored by column in the shared
    folder, so that the files are taken apart once however often rows are read.
    ``options`` are those of Spark's CSV reader.  An empty field is null.
    """
    records, headers = csv_records(spark, path)
    options = {"multiLine": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST", **(options or {})}
    if schema is not None:
        return records.select(F.from_csv("record", schema.toDDL(), options).alias("r")).select("r.*")
    if len(headers) != 1:
        raise ValueError(f"the files under {path} have {'different headers' if headers else 'no header'}")
    names = header_names(spark, headers[0], options)
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    stored = fresh_dir(spark, "csv-fields")
    records.select(F.from_csv("record", fields, options).alias("r")).select("r.*").write.parquet(stored)
    rows = spark.read.schema(fields).parquet(stored)
    return inferred(rows.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(names)]), text)


def header_names(spark: SparkSession, header: str, options: dict) -> list[str]:
    """The fields of a header record, without a byte-order mark."""
    width = F.size(F.split(F.lit(header), ","))
    most = spark.range(1).select(width).first()[0]  # commas inside quotes make this too large
    fields = F.from_csv(F.lit(header.strip("\ufeff\r")), ", ".join(f"c{i} string" for i in range(most)), {**options, "mode": "PERMISSIVE"})
    names = list(spark.range(1).select(fields.alias("r")).select("r.*").first())
    while names and names[-1] is None:
        names.pop()
    return names

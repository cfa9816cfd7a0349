"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 100_000


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting when it has at most ``rows`` rows, else unchanged.

    ``df`` must be cheap to count (a checkpointed table) and have narrow rows.
    """
    return F.broadcast(df) if df.count() <= rows else df


def set_aside(df: DataFrame, *needed: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with all columns but the ``needed`` ones as one, and a function that puts them back.

    Whatever the caller's columns are called, they can't clash with those that
    an operator adds in between.  Columns that the operator leaves in its
    result follow the caller's, and replace those of the same name.
    """
    others = [c for c in df.columns if c not in needed]
    packed = df.select(*[c for c in df.columns if c in needed], *([F.struct(*others).alias("_others")] if others else []))

    def restored(result: DataFrame) -> DataFrame:
        added = [c for c in result.columns if c not in packed.columns]
        return result.select(*[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in df.columns if c not in added], *added)

    return packed, restored


def is_held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents kept out of training: crc32 of the id's text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def widened(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, given as in DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])

"""Seeded, partition-independent row assignment from an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_hash(id_col: Column, prefix: str) -> Column:
    """Integer value of the first 8 hex digits of ``md5(prefix || id)``.

    It depends only on the id, never on row order or partitioning, so splits
    and folds are identical however the data is laid out, and repeated rows of
    one id always land on the same side.
    """
    digest = F.md5(F.concat(F.lit(prefix), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def holdout_side(id_col: Column, seed: int = 1234, train_percent: int = 70) -> Column:
    return F.when(id_hash(id_col, f"{seed}:") % 100 < train_percent, "train").otherwise("test")


def fold_of(id_col: Column, folds: int = 3) -> Column:
    return (id_hash(id_col, "fold:") % folds).cast("int")

"""Recognising repeated deliveries of numbered rows from ranges of the numbers seen.

Senders number their rows one after another, so the numbers that arrived form
few ranges, however many rows there are.  A set of them would grow with every
row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from qualis.session import ship_package

BLOCK_BITS = 16  # numbers that agree above these bits share a state row, so a long sender has many


def absorb(starts: np.ndarray, stops: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add ``numbers`` to sorted ranges from ``starts`` to ``stops``, both included.

    Returns the new starts and stops, and for each number whether it is new:
    outside the ranges and not earlier in ``numbers``.
    """
    first = np.zeros(len(numbers), dtype=bool)
    first[np.unique(numbers, return_index=True)[1]] = True
    at = np.searchsorted(starts, numbers, side="right") - 1
    new = first & ((at < 0) | (numbers > np.append(stops, 0)[at]))
    low = np.concatenate([starts, numbers[new]])
    order = np.argsort(low)
    low, high = low[order], np.concatenate([stops, numbers[new]])[order]
    gap = low[1:] > high[:-1] + 1
    return low[np.append(True, gap)[:len(low)]], high[np.append(gap, True)[:len(high)]], new


def first_deliveries(rows: DataFrame, sender: str, number: str) -> DataFrame:
    """The rows of a stream whose ``number`` has not arrived from their ``sender`` before.

    Both columns are whole numbers and never null.  All columns are kept; they
    pass through pandas, so send times as whole numbers.  State is a list of
    ranges for each sender and block of ``2 ** BLOCK_BITS`` numbers: a block
    without gaps has one, and the blocks of a busy sender are separate tasks'
    work.
    """
    ship_package(rows.sparkSession)
    columns = rows.columns

    def unseen(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, stops = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
        for batch in batches:
            starts, stops, new = absorb(starts, stops, batch[number].to_numpy(dtype=np.int64))
            yield batch.loc[new, columns]
        state.update((starts.tolist(), stops.tolist()))

    blocks = rows.withColumn("_block", F.shiftright(number, BLOCK_BITS))
    return blocks.groupBy(sender, "_block").applyInPandasWithState(
        unseen, rows.schema, "starts array<bigint>, stops array<bigint>", "append", GroupStateTimeout.NoTimeout)

"""Packing sequences into token-budget batches with optimal length buckets.

A batch pads its sequences to one length.  Dynamic programming over the
histogram of all lengths picks the bucket boundaries with the least padding;
inside a bucket, sequences in seeded order fill batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualis.session import materialize

ROWS_AT_ONCE = 256


def bucket_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds that minimise padding.

    ``counts[n]`` is the number of sequences of length ``n``.  Each sequence is
    padded to the smallest bound that is not below its length.
    """
    longest = int(np.flatnonzero(counts).max(initial=0))
    number = np.cumsum(counts[:longest + 1]).astype(np.float64)
    tokens = np.cumsum(counts[:longest + 1] * np.arange(longest + 1)).astype(np.float64)
    length = np.arange(longest + 1)
    best, came = length * number - tokens, []
    for _ in range(min(buckets, longest + 1) - 1):
        better, start = best.copy(), np.full(longest + 1, -1)
        for at in range(0, longest + 1, ROWS_AT_ONCE):
            to = length[at:at + ROWS_AT_ONCE, None]
            cost = best[None, :] + to * (number[to] - number[None, :]) - (tokens[to] - tokens[None, :])
            cost[length[None, :] >= to] = np.inf
            first = cost.argmin(axis=1)
            lower = cost[np.arange(len(first)), first]
            improved = lower < best[at:at + ROWS_AT_ONCE]
            better[at:at + ROWS_AT_ONCE][improved] = lower[improved]
            start[at:at + ROWS_AT_ONCE][improved] = first[improved]
        came.append(start)
        best = better
    bounds, end = [longest], longest
    for start in reversed(came):
        if start[end] >= 0:
            end = int(start[end])
            bounds.append(end)
    return sorted(bounds)


def pack(docs: DataFrame, max_tokens: int = 2_048, buckets: int = 16, batch_tokens: int = 65_536,
         shard_rows: int = 65_536, seed: int = 1) -> DataFrame:
    """Deal every document's tokens into batches.

    ``docs`` has ``doc_id`` and ``n_tokens``; other columns are ignored.  A
    document longer than ``max_tokens`` becomes several sequences, so each of
    its tokens is packed exactly once.  Returns one row per sequence:

    ``doc_id, part, first_token, n_tokens, padded_tokens, shard, batch``

    ``(padded_tokens, shard, batch)`` names a batch; its sequences times
    ``padded_tokens`` stay within ``batch_tokens``.  A bucket's sequences are
    dealt over shards of about ``shard_rows``, each numbering its own batches,
    so no bucket meets in one task.  Documents that are empty or have a null
    count give one sequence without tokens; repeated rows are packed as often
    as they occur; an empty table gives no rows.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold the longest sequence")
    tokens = F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint")
    parts = F.greatest(F.ceil(tokens / max_tokens), F.lit(1)).cast("int")
    first = (F.col("part") * F.lit(max_tokens)).cast("bigint")
    sequences = materialize(
        docs.select("doc_id", tokens.alias("_all"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        .select("doc_id", "part", first.alias("first_token"),
                F.least(F.col("_all") - first, F.lit(max_tokens)).cast("int").alias("n_tokens")))
    counts = np.zeros(max_tokens + 1, dtype=np.int64)
    for length, n in sequences.groupBy("n_tokens").count().collect():  # at most max_tokens + 1 rows
        counts[length] = n
    bounds = bucket_bounds(counts, buckets)
    held = np.diff(np.concatenate([[0], np.cumsum(counts)[bounds]]))
    padded, shards = F.lit(bounds[-1]), F.lit(max(1, -(-int(held[-1]) // shard_rows)))
    for bound, n in list(zip(bounds, held, strict=True))[-2::-1]:
        inside = F.col("n_tokens") <= bound
        padded = F.when(inside, bound).otherwise(padded)
        shards = F.when(inside, max(1, -(-int(n) // shard_rows))).otherwise(shards)
    order = F.xxhash64(F.lit(seed), "doc_id", "part")
    place = Window.partitionBy("padded_tokens", "shard").orderBy("_order", "doc_id", "part")
    each = F.floor(F.lit(batch_tokens) / F.greatest("padded_tokens", F.lit(1)))
    return (sequences.withColumn("padded_tokens", padded.cast("int")).withColumn("_order", order)
            .withColumn("shard", F.pmod("_order", shards).cast("int"))
            .withColumn("batch", F.floor((F.row_number().over(place) - 1) / each).cast("int")).drop("_order"))

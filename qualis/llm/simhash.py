"""Near-duplicate documents by SimHash fingerprints compared in bit slices.

Fingerprints are stored vertically: one bitmap for each of the 64 bit
positions, each word holding that bit of 64 fingerprints.  A few bitwise
operations then update the distances of 64 pairs at once, kept as carry-save
counters, and a word is abandoned once all its pairs exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from qualis.llm.common import set_aside
from qualis.llm.components import components
from qualis.session import materialize

BITS = 64
FULL = np.uint64(2**64 - 1)
TILE = 1_024
QUERIES = 64


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near(prints: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs of fingerprints differ in at most ``radius`` bits, as a square boolean matrix."""
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    held = np.zeros((BITS, -(-n // 64) * 64), dtype=np.uint8)
    held[:, :n] = bits.T
    planes = np.packbits(held, axis=1, bitorder="little").view("<u8")
    digits = radius.bit_length()
    start = 2**digits - 1 - radius  # counters overflow just above the radius
    close = np.zeros((n, planes.shape[1]), dtype=np.uint64)
    for at in range(0, n, QUERIES):
        asked = np.where(bits[at:at + QUERIES], FULL, np.uint64(0))
        words = np.arange(planes.shape[1])
        shape = (len(asked), len(words))
        counters = [np.full(shape, FULL if start >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
        over = np.zeros(shape, dtype=np.uint64)
        for plane in range(BITS):
            carry = planes[plane, words][None, :] ^ asked[:, plane, None]
            for d, counter in enumerate(counters):
                counters[d], carry = counter ^ carry, counter & carry
            over |= carry
            if plane % 8 == 7:
                alive = (over != FULL).any(axis=0)
                if not alive.all():
                    words, over, counters = words[alive], over[:, alive], [c[:, alive] for c in counters]
                    if not len(words):
                        break
        close[at:at + QUERIES, words] = ~over
    return np.unpackbits(close.view(np.uint8), axis=1, count=n, bitorder="little").astype(bool)


def linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the smallest index that a chain of near fingerprints reaches."""
    rows, columns = np.nonzero(near(prints, radius))
    starts = np.searchsorted(rows, np.arange(len(prints)))
    low = np.arange(len(prints))
    while True:
        lower = np.minimum.reduceat(low[columns], starts)
        lower = lower[lower]
        if (lower == low).all():
            return low
        low = lower


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius``.

    The 64 bits are cut into ``radius + 2`` bands: two near fingerprints agree
    in at least two of them, so only those that share a pair of bands are
    compared.  A large group is cut into tiles, and every pair of tiles is
    compared apart.  Each comparison returns a star for each linked set, never
    all of its pairs.
    """
    cuts = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(masks, 2)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("bands", "bits"))
    shared = keyed.groupBy("bands", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    tile, other = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int"), F.col("other")
    grouped = (keyed.join(shared, ["bands", "bits"])
               .withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
               .groupBy("bands", "bits", F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high"))
               .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(groups: list[np.ndarray]) -> pa.RecordBatch:
            values = np.unique(np.concatenate(groups))
            low = linked(values.view(np.uint64), radius)
            tied = low != np.arange(len(low))
            return pa.RecordBatch.from_pydict({"a": values[tied], "b": values[low[tied]]})

        waiting, size = [], 0
        for batch in batches:
            for group in batch["prints"]:
                waiting.append(group.values.to_numpy())
                size += len(waiting[-1])
                if size >= TILE:  # groups are compared together: a link across groups is a link too
                    yield links(waiting)
                    waiting, size = [], 0
        if waiting:
            yield links(waiting)

    return grouped.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per document:

    ``doc_id, text_hash, fingerprint, group, component_id``

    ``fingerprint`` and ``group`` are 64-bit patterns (signed), ``group`` being
    shared by all linked documents; ``component_id`` is the smallest id among
    them; ``text_hash`` tells apart rows that share an id.  Texts that are null
    or hold no word have fingerprint 0 and are linked like any other.  An empty
    table gives no rows.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                                              "fingerprint": prints.view(np.int64)})

    prints = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                         .mapInArrow(hashed, f"doc_id {kind}, text_hash bigint, fingerprint bigint"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(_links(distinct, radius))
    grouped = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")))
    least = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (prints.join(grouped.join(least, "group").select("fingerprint", "group", "component_id"), "fingerprint")
            .select("doc_id", "text_hash", "fingerprint", "group", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id; all columns are kept."""
    docs, restored = set_aside(docs, "doc_id", "text")
    kept = (near_duplicates(docs, shingle_words, radius)
            .groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")))
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(F.col("kept.doc_id")) & (hashed["_hash"] == F.col("kept.text_hash"))
    return restored(hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_hash"]).drop("_hash"))

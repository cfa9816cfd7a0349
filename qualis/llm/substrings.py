"""Removing long repeated substrings with a distributed suffix merge sort.

Which strings of ``length`` bytes also occur in an earlier document?  Every
such string is tied to its anchor, the 8-byte string in it with the lowest
hash, so equal strings have equal anchors at equal offsets, and the suffixes
that start at anchors stand for all others.

1. Each task sorts the anchor suffixes of some documents into runs, one for
   each bucket of anchors, and front-codes them: a suffix is sent as the length
   of the prefix it shares with the one before it, and the rest.
2. Each bucket merges its runs with a loser tree that knows the common prefix
   of every suffix and the last one put out, and compares only what follows.
3. The common prefixes of the merged order show which suffixes go together,
   and the bytes before the anchors complete the comparison.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from qualis.llm.common import set_aside, widened

ANCHOR = 8
LONGEST = ANCHOR + 63  # offsets of an anchor fit the bits of one word
BUCKET_BYTES = 16 << 20
RUN_BYTES = 6 << 20
PIECE_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def anchored(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The anchor suffixes of some texts.

    An anchor serves a range of consecutive strings of ``length`` bytes, which
    hold from ``left`` bytes before it to ``right`` bytes from it on.
    ``suffix`` has the bytes from the anchor on and ``before`` those before
    it, nearest first, both filled up with zeros.
    """
    sizes = np.array(list(map(len, texts)))
    ends = np.cumsum(sizes)
    size = int(ends[-1])
    codes = np.frombuffer(b"".join(texts) + bytes(length + 8), dtype=np.uint8)
    hashes = _mix(np.ndarray((size,), "<u8", codes, strides=(1,)))  # of the 8 bytes from each on
    lowest = hashes & HIGH | np.arange(size, dtype=np.uint64)
    span, offsets = 1, length - ANCHOR + 1
    while 2 * span <= offsets:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    if offsets > span:
        lowest = np.minimum(lowest[:span - offsets], lowest[offsets - span:])
    whole = np.ones(size, dtype=bool)  # strings that end inside their text
    cut = ends[:, None] - np.arange(1, length)
    whole[cut[cut >= (ends - sizes)[:, None]]] = False
    at = np.flatnonzero(whole)
    anchor = (lowest[at] & LOW).astype(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = at[np.append(first[1:], len(at)) - 1] if len(at) else at
    anchor, first = anchor[first], at[first]
    left, right = anchor - first, last + length - anchor
    ahead, behind = np.arange(length), np.arange(length - ANCHOR)
    suffix = codes[anchor[:, None] + ahead] * (ahead < right[:, None])
    before = codes[np.maximum(anchor[:, None] - 1 - behind, 0)] * (behind < left[:, None])
    owner = np.searchsorted(ends, first, side="right")
    return {"suffix": suffix.astype(np.uint8), "before": before.astype(np.uint8), "left": left.astype(np.uint8),
            "right": right.astype(np.uint8), "doc": owner.astype(np.uint32),
            "at": (anchor - (ends - sizes)[owner]).astype(np.uint32), "hash": hashes[anchor]}


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """For each row the number of leading bytes it shares with the row before; 0 for the first."""
    lengths = np.zeros(len(rows), dtype=np.uint8)
    if len(rows) > 1:
        differs = rows[1:] != rows[:-1]
        lengths[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return lengths


def _planes(values: np.ndarray) -> np.ndarray:
    """Integers as one row for each of their bytes: high bytes are mostly zero and compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.copy()


def _values(planes: np.ndarray, kind: type) -> np.ndarray:
    return planes.T.copy().view(kind).ravel()


def front_coded(part: dict[str, np.ndarray], ids: np.ndarray, checks: np.ndarray) -> bytes:
    """One sorted run as compressed bytes, with the ids and checksums of just the documents in it."""
    held, doc = np.unique(part["doc"], return_inverse=True)
    shared = np.minimum(common_prefixes(part["suffix"]), part["right"])
    text = np.hstack([part["before"][:, ::-1], part["suffix"]])[_sent(part["left"], shared, part["right"], part["suffix"].shape[1])]
    return ZstdCompressor(level=6).compress(pickle.dumps((
        part["suffix"].shape[1], shared, part["left"], part["right"], text, _planes(doc.astype(np.uint32)), _planes(part["at"]), part["known"],
        _planes(np.diff(ids[held], prepend=0)), checks[held].astype(np.uint32)), protocol=5))


def _sent(left: np.ndarray, shared: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Which bytes around each anchor a run holds: those before it, and those past the shared prefix."""
    place = np.arange(ANCHOR - length, length)
    return (place >= -left.astype(np.int16)[:, None]) & (place < right[:, None]) & ((place < 0) | (place >= shared[:, None]))


def decoded(run: bytes) -> dict[str, np.ndarray]:
    """The suffixes of a run, with the id and text checksum of each one's document."""
    length, shared, left, right, text, doc, at, known, ids, checks = pickle.loads(ZstdDecompressor().decompress(run))
    row = np.arange(len(shared))
    around = np.zeros((len(shared), 2 * length - ANCHOR), dtype=np.uint8)
    around[_sent(left, shared, right, length)] = text
    before, suffix = around[:, length - ANCHOR - 1::-1], around[:, length - ANCHOR:]
    for c in range(int(shared.max(initial=0))):
        suffix[:, c] = suffix[np.maximum.accumulate(np.where(shared <= c, row, 0)), c]
    doc = _values(doc, np.uint32)
    return {"suffix": suffix, "before": before, "left": left, "right": right, "at": _values(at, np.uint32), "known": known,
            "id": np.cumsum(_values(ids, np.int64))[doc], "check": checks[doc]}


def sorted_runs(ids: list[int], checks: list[int], texts: list[bytes], length: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """The front-coded run of each bucket for some documents.

    Of equal suffixes with equal bytes before them, the smallest document's is
    merged for all; those of later documents are ``known`` to be repeats.
    """
    order = sorted(range(len(ids)), key=ids.__getitem__)
    texts = [texts[i] for i in order]
    numbers, sums = np.array(ids, dtype=np.int64)[order], np.array(checks, dtype=np.int64)[order]
    parts, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= PIECE_BYTES or i == len(texts) - 1:
            piece = anchored(texts[start:i + 1], length)
            piece["doc"] += np.uint32(start)
            parts.append(piece)
            start, size = i + 1, 0
    every = {k: np.concatenate([p.pop(k) for p in parts]) for k in list(parts[0])}
    bucket = (_mix(every.pop("hash")) % np.uint64(buckets)).astype(">u4")
    keys = np.hstack([bucket.view(np.uint8).reshape(-1, 4), every.pop("suffix"), every.pop("before"),
                      every.pop("left")[:, None], every.pop("right")[:, None]])
    rank = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
    keys, bucket = keys[rank], bucket[rank]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    every = {k: v[rank] for k, v in every.items()} | {
        "suffix": keys[:, 4:4 + length], "before": keys[:, 4 + length:-2], "left": keys[:, -2], "right": keys[:, -1]}
    number = numbers[every["doc"]]
    every["known"] = number > number[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
    for a, b in zip(edges, [*edges[1:], len(bucket)], strict=True):
        yield int(bucket[a]), front_coded({k: v[a:b] for k, v in every.items()}, numbers, sums)


def merge(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of equally long strings with a loser tree.

    Each run comes with the common prefixes of its neighbours.  Returns the
    merged ``(run, index)`` and the common prefix of each with the one before.
    Every string in the tree knows its common prefix with the last string put
    out: the one with the longer prefix is smaller, and only on a tie are the
    bytes after it compared.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    ended = (-1, b"", -1)  # known prefix, string, run
    nexts = [0] * len(runs)

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser, the loser with its common prefix with the winner."""
        known = a[0]
        if known != b[0]:
            return (a, b) if known > b[0] else (b, a)
        if known < 0:
            return a, b
        x, y = a[1], b[1]
        if x[known:] == y[known:]:
            return (a, (len(y), y, b[2])) if a[2] < b[2] else (b, (len(x), x, a[2]))
        while x[known:known + 8] == y[known:known + 8]:
            known += 8
        while x[known] == y[known]:
            known += 1
        return (a, (known, y, b[2])) if x[known] < y[known] else (b, (known, x, a[2]))

    level = [(0, keys[0], i) if keys else ended for i, (keys, _) in enumerate(runs)] + [ended] * (width - len(runs))
    losers = [ended] * width
    at = width
    while len(level) > 1:
        at //= 2
        played = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[at:2 * at] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    best, order, shared = level[0], [], []
    while best[0] >= 0:
        run = best[2]
        order.append((run, nexts[run]))
        shared.append(best[0])
        nexts[run] = i = nexts[run] + 1
        keys, prefixes = runs[run]
        best = (prefixes[i], keys[i], run) if i < len(keys) else ended
        node = (width + run) // 2
        while node:
            other = losers[node]
            if other[0] > best[0]:
                best, losers[node] = other, best
            elif other[0] == best[0] >= 0:
                best, losers[node] = play(best, other)
            node //= 2
    return order, shared


def _hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), dtype=np.uint64)
    for word in np.ascontiguousarray(rows).view("<u8").T:
        hashes = _mix(hashes + word)
    return hashes


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which of some hashes occur more than once."""
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    found = np.zeros(len(hashes), dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def repeats(runs: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The byte ranges ``id, check, start, stop`` of one bucket that earlier documents hold too.

    Runs are decoded one at a time, first to see which suffixes may have an
    equal one and then to keep only those.
    """
    found, ahead, around = [], [], []
    for part in map(decoded, runs):
        known, at = part["known"], part["at"].astype(np.int64)
        found.append({k: v[known] for k, v in (("id", part["id"]), ("check", part["check"]), ("start", at - part["left"]), ("stop", at + part["right"]))})
        # Equal strings share 24 bytes from their anchor on, or the anchor and 24 bytes before it.
        suffix, before = part["suffix"][~known], part["before"][~known]
        ahead.append(_hashes(suffix[:, :24]))
        around.append(_hashes(np.hstack([before[:, :24], suffix[:, :ANCHOR]])))
    kept = np.split(_repeated(np.concatenate(ahead)) | _repeated(np.concatenate(around)), np.cumsum(list(map(len, ahead)))[:-1])
    parts, sources = [], []
    for part, keep in zip(map(decoded, runs), kept, strict=True):
        chosen = np.flatnonzero(~part.pop("known"))[keep]
        part = {k: v[chosen] for k, v in part.items()}
        suffix = part.pop("suffix")
        rows = suffix.tobytes()
        sources.append(([rows[i:i + length] for i in range(0, len(rows), length)], common_prefixes(suffix).tolist()))
        parts.append(part)
    order, shared = merge(sources)
    if order:
        starts = np.cumsum([0, *(len(p["at"]) for p in parts)])
        pairs = np.array(order)
        rank = starts[pairs[:, 0]] + pairs[:, 1]
        every = {k: np.concatenate([p[k] for p in parts])[rank] for k in parts[0]}
        masks = _earlier(every, np.array(shared), length)
        while (at := np.flatnonzero(masks)).size:  # each run of bits is one range of bytes
            bits = masks[at]
            low = bits & (~bits + np.uint64(1))
            rest = bits & (bits + low)
            near = np.log2(low.astype(np.float64)).astype(np.int64)
            far = near + np.bitwise_count(bits ^ rest) - 1
            place = every["at"][at].astype(np.int64)
            found.append({"id": every["id"][at], "check": every["check"][at], "start": place - far, "stop": place - near + length})
            masks[at] = rest
    return {k: np.concatenate([f[k] for f in found]) for k in ("id", "check", "start", "stop")}


def _earlier(every: dict[str, np.ndarray], shared: np.ndarray, length: int) -> np.ndarray:
    """For each merged suffix the offsets of its anchor, as bits, whose string an earlier document has too."""
    masks, before = np.zeros(len(shared), dtype=np.uint64), np.zeros(len(shared), dtype=np.uint64)
    nearest = length - every["right"].astype(np.int64)
    for offset in range(length - ANCHOR + 1):
        if offset:
            before = _mix(before + every["before"][:, offset - 1] + np.uint64(1))
        together = shared >= length - offset
        near = together | np.append(together[1:], False)
        at = np.flatnonzero(near & (nearest <= offset) & (every["left"] >= offset))
        if not at.size:
            continue
        keys = _mix(np.cumsum(~together).astype(np.uint64)[at]) ^ before[at]
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ids = every["id"][at]
        least = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(at))))
        masks[at[ids > least]] |= np.uint64(1 << offset)
    return masks


def repeated_ranges(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, text_check, start, stop``: bytes covered by strings that also start in an earlier document.

    Ranges of one document may overlap.  ``text_check`` is the crc32 of the
    text and tells apart rows that share an id.
    """
    if not 2 * 24 <= length <= LONGEST:
        raise ValueError(f"length must be from 48 to {LONGEST}")
    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), F.crc32("text").alias("check"), "text")
    size = known.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs(rows: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
            for bucket, run in sorted_runs(*map(list, zip(*rows, strict=True)), length, buckets):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "run": pa.array([run], pa.binary())})

        rows, held = [], 0
        for batch in batches:
            for doc_id, check, text in zip(*(batch[c] for c in ("doc_id", "check", "text")), strict=True):
                value = text.as_buffer().to_pybytes()
                if len(value) >= length:
                    rows.append((doc_id.as_py(), check.as_py(), value))
                    held += len(value)
                if held >= RUN_BYTES:
                    yield from runs(rows)
                    rows, held = [], 0
        if rows:
            yield from runs(rows)

    def receive(bucket: pa.Table) -> pa.Table:
        found = repeats([run.as_py() for run in bucket["run"]], length)
        return pa.table({"doc_id": found["id"], "text_check": found["check"].astype(np.int64),
                         "start": found["start"].astype(np.int32), "stop": found["stop"].astype(np.int32)})

    return (known.mapInArrow(send, "bucket int, run binary").groupBy("bucket")
            .applyInArrow(receive, "doc_id bigint, text_check bigint, start int, stop int"))


def remove_repeats(docs: DataFrame, length: int = 50, as_text: bool = False) -> DataFrame:
    """Add ``removed`` and ``kept`` to every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are kept, and earlier
    ones of the added names replaced.  Texts are UTF-8 bytes.  A byte is
    removed if a string of ``length`` bytes around it also starts in a document
    with a smaller id; all strings are judged on the texts as given.
    ``removed`` lists the maximal removed ranges (``start``, ``stop``) and
    ``kept`` holds the remaining bytes or, with ``as_text``, the characters that
    remain whole.  A null text counts as empty.  Rows that
    share an id, and rows with a null id, remove nothing from each other.
    """
    ranges = (repeated_ranges(docs, length).groupBy("doc_id", "text_check")
              .agg(F.collect_list(F.struct("start", "stop")).alias("_ranges"))
              .withColumnsRenamed({"doc_id": "_id", "text_check": "_check"}))
    rows, restored = set_aside(docs, "doc_id", "text")
    names = rows.columns
    joined = rows.join(ranges, (rows["doc_id"] == F.col("_id")) & (F.crc32(rows["text"]) == F.col("_check")), "left").drop("_id", "_check")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch["text"], batch["_ranges"], strict=True):
                value = text.as_buffer().to_pybytes() if text.is_valid else b""
                merged, rest, end = [], [], 0
                if found.is_valid:
                    starts, stops = (found.values.field(c).to_numpy() for c in ("start", "stop"))
                    order = np.argsort(starts, kind="stable")
                    starts, reach = starts[order], np.maximum.accumulate(stops[order])
                    new = np.append(True, starts[1:] > reach[:-1])
                    merged = list(zip(starts[new].tolist(), reach[np.append(new[1:], True)].tolist(), strict=True))
                for start, stop in merged:
                    rest.append(value[end:start])
                    end = stop
                removed.append([{"start": a, "stop": b} for a, b in merged])
                rest.append(value[end:])
                kept.append("".join(piece.decode(errors="ignore") for piece in rest) if as_text else b"".join(rest))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), pa.array(kept, pa.string() if as_text else pa.binary())],
                names=[*names, "removed", "kept"])

    kind = "string" if as_text else "binary"
    return restored(joined.mapInArrow(cut, widened(rows, f"removed array<struct<start:int,stop:int>>, kept {kind}")))

"""Exact token counts for every prefix of a text, by dynamic programming.

For byte-pair encodings the tokens of a prefix are the tokens of a shorter
prefix plus one more.  That last token is the one vocabulary piece that ends
there and is a stable neighbour of the token before it: encoding the two
together leaves both as they are.  One pass over a text so gives the count at
every character, and answers how much of it fits a budget without encoding
anything again.

No piece spans the end of a word and what follows, so words are independent:
each distinct word is solved once per worker and its counts are reused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how the vocabulary writes a space
KEPT_WORDS = 1_000_000
NEVER = float("inf")
# Ways to cut a text between words, finest first: a run of spaces belongs to what follows it.
CUTS = (r" *(?:[^\W\d_²]+|\d|[\W_²]+?(?= |[^\W_²]|$))| +", r" *[^ ]+| +")


class PrefixCounter:
    """Counts the tokens of every prefix under a sentencepiece byte-pair model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.rank = {model.id_to_piece(i).replace(SPACE, " "): -model.get_score(i) for i in ids}
        self.cut = next(c for c in map(re.compile, CUTS) if all(len(c.findall(p)) == 1 for p in self.rank))
        self.counts: dict[str, int] = {}
        self.stable: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short string: the best-ranked neighbours merge first, leftmost on ties."""
        parts, rank = list(text), self.rank.get
        while pairs := [a + b for a, b in pairwise(parts)]:
            ranks = [rank(pair, NEVER) for pair in pairs]
            best = min(ranks)
            if best == NEVER:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [pairs[at]]
        return parts

    def prefixes(self, word: str) -> list[int]:
        """The number of tokens of each prefix of ``word``, from one character to the whole."""
        last, counts, rank, stable = [""], [0], self.rank, self.stable
        for end in range(1, len(word) + 1):
            start = end
            while start:
                start -= 1
                piece = word[start:end]
                if piece in rank or start == end - 1:
                    pair = (last[start], piece)
                    fits = stable.get(pair)
                    if fits is None:
                        fits = stable[pair] = self.merged(pair[0] + piece) == [p for p in pair if p]
                    if fits:
                        break
            last.append(piece)
            counts.append(counts[start] + (1 if piece in rank else len(piece.encode("utf-8", "surrogatepass"))))
        if len(self.stable) > KEPT_WORDS:
            self.stable.clear()
        return counts[1:]

    def words(self, text: str) -> list[str]:
        """The independent words of a text; the encoding puts a space before it."""
        return self.cut.findall(" " + text.replace(SPACE, " ")) if text else []

    def word_counts(self, words: list[str]) -> list[int]:
        """The number of tokens of each word."""
        known = self.counts
        if len(known) > KEPT_WORDS:
            known.clear()
        found = list(map(known.get, words))
        if None in found:
            for i, n in enumerate(found):
                if n is None:
                    word = words[i]
                    n = known.get(word)
                    if n is None:
                        n = known[word] = self.prefixes(word)[-1]
                    found[i] = n
        return found

    def every_prefix(self, text: str) -> list[int]:
        """The number of tokens of the first 1, 2, 3, ... characters of a text."""
        counts, total = [], 0
        for word in self.words(text):
            inside = self.prefixes(word)
            counts += [total + n for n in inside]
            total += inside[-1]
        return counts[1:]

    def fitting(self, words: list[str], counts: list[int], budget: int) -> int:
        """The length of the longest prefix of a text with at most ``budget`` tokens."""
        totals = list(accumulate(counts, initial=0))
        if totals[-1] <= budget:
            return sum(map(len, words)) - bool(words)
        at, start = len(words), sum(map(len, words))
        while at:  # the last words may hold a prefix that fits, although longer than one that doesn't
            at -= 1
            start -= len(words[at])
            if totals[at] <= budget:
                inside = self.prefixes(words[at])
                fits = [i for i, n in enumerate(inside, 1) if totals[at] + n <= budget]
                return max(start + (fits[-1] if fits else 0) - 1, 0)
        return 0


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, budget: int = 4_096, prefixes: bool = False) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``model_file`` is a sentencepiece byte-pair model that leaves texts as they
    are (no normalisation); the file is sent to every executor.  Returns

    ``doc_id, n_bytes, n_tokens, fitting_chars``

    where ``fitting_chars`` is the length of the longest prefix with at most
    ``budget`` tokens.  With ``prefixes`` there is also ``prefix_tokens``, the
    count after each character: element ``i`` is the cost of cutting the text
    after ``i`` characters.  A null text counts as empty, with no tokens;
    repeated rows are counted each.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            columns = {"doc_id": batch["doc_id"], "n_bytes": [], "n_tokens": [], "fitting_chars": []}
            for text in texts:
                words = counter.words(text)
                counts = counter.word_counts(words)
                columns["n_bytes"].append(len(text.encode()))
                columns["n_tokens"].append(sum(counts))
                columns["fitting_chars"].append(counter.fitting(words, counts, budget))
            if prefixes:
                columns["prefix_tokens"] = pa.array(map(counter.every_prefix, texts), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(
                {k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_bytes bigint, n_tokens bigint, fitting_chars bigint"
    return docs.select("doc_id", "text").mapInArrow(count, schema + ", prefix_tokens array<int>" * prefixes)


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> SentencePieceProcessor:
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=model_file)


def total_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """The ``n_tokens`` of :func:`count_tokens` alone: ``doc_id, n_tokens``.

    Without prefixes to answer for, the model's own encoder is faster.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in batches:
            totals = [len(encoder.encode(text or "")) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_tokens": pa.array(totals, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens bigint")

"""Language identification by multilingual mixture inference.

Each language has a distribution over hashed byte trigrams, counted over all
training documents.  A document is a mixture of languages: expectation
maximisation estimates its proportions, and a language joins the document's
set only if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.common import widened

GRAMS = 16_384
UNKNOWN = "und"


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigrams of a lower-cased text and how often each occurs."""
    codes = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    grams = (codes[:-2] * 7_919 + codes[1:-1] * 271 + codes[2:]) * np.uint32(2_654_435_761) >> np.uint32(18)
    counts = np.bincount(grams, minlength=GRAMS)
    held = np.flatnonzero(counts)
    return held, counts[held]


def count_grams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over all documents whose ``lang`` and ``text`` are known."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held, counts = gram_counts(text)
                totals.setdefault(lang, np.zeros(GRAMS, dtype=np.int64))[held] += counts
        for lang, total in totals.items():
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(held), pa.string()),
                                              "gram": held.astype(np.int32), "n": total[held]})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return (known.mapInArrow(count, "lang string, gram int, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Trigram probabilities of each language; one language takes 128 KB."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.5
        self.chance = smoothed / smoothed.sum(axis=1, keepdims=True) if len(languages) else smoothed

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Learn from all of ``docs (text, lang)``; at most ``GRAMS`` counts a language reach the driver."""
        rows = count_grams(docs).toArrow()
        names = rows["lang"].to_pylist()
        languages = sorted(set(names))
        place = {name: i for i, name in enumerate(languages)}
        counts = np.zeros((len(languages), GRAMS))
        counts[[place[n] for n in names], rows["gram"].to_numpy()] = rows["n"].to_numpy()
        return cls(languages, counts)

    def mixture(self, held: np.ndarray, counts: np.ndarray, penalty: float, rounds: int = 12) -> tuple[list[int], np.ndarray]:
        """The chosen languages and their proportions."""
        chance, total = self.chance[:, held], counts.sum()

        def fitted(chosen: list[int]) -> tuple[float, np.ndarray]:
            part = np.full(len(chosen), 1 / len(chosen))
            rows = chance[chosen]
            for _ in range(rounds if len(chosen) > 1 else 0):
                part = part * (rows @ (counts / (part @ rows))) / total
            return float(counts @ np.log(part @ rows)), part

        likely = np.argsort(-fitted(list(range(len(chance))))[1], kind="stable")
        chosen = [int(np.argmax(np.log(chance) @ counts))]
        best, part = fitted(chosen)
        for other in map(int, likely):
            if other in chosen:
                continue
            more, parts = fitted([*chosen, other])
            if more - best <= penalty * np.log(total + 1):
                break
            chosen, best, part = [*chosen, other], more, parts
        return chosen, part

    def predict(self, text: str | None, penalty: float = 8.0) -> tuple[str, float, list[str]]:
        """The main language, its proportion, and all languages of the text, largest proportion first."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, []
        chosen, part = self.mixture(*gram_counts(text), penalty)
        order = np.argsort(-part, kind="stable")
        return self.languages[chosen[order[0]]], float(min(part[order[0]], 1)), [self.languages[chosen[i]] for i in order]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to every document.

    ``docs`` has ``text``; other columns are kept, and earlier ones of the added
    names replaced.  ``lang_pred`` is ``und`` with score 0 and no languages for
    a text that is null or has no letter, or if no language was learned.  An
    empty table stays empty.
    """
    added = ["lang_pred", "score", "languages"]
    kept = docs.drop(*added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, languages = zip(*map(model.predict, batch["text"].to_pylist()), strict=True) if len(batch) else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(languages, pa.list_(pa.string()))],
                names=[*batch.schema.names, *added])

    return kept.mapInArrow(predict, widened(kept, "lang_pred string, score double, languages array<string>"))

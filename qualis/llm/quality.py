"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label.  Each
passage is encoded by what its characters and words look like; gated
attention, learned with the classifier from the document labels, weighs the
passages, and the weighted sum of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.common import widened
from qualis.session import materialize

PASSAGE_WORDS = 128
KINDS = np.full(256, 7, dtype=np.uint8)  # bytes past ASCII
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b".,", b"'\"-:;?()")):
    KINDS[list(_bytes)] = _kind
KINDS[[c for c in range(128) if KINDS[c] == 7]] = 6  # all other ASCII signs
SINGLES, PAIRS, EXTRA = 129, 64, 3
WIDTH = SINGLES + PAIRS + EXTRA


def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The encodings of all passages of some texts, and each text's first passage.

    A passage is ``PASSAGE_WORDS`` words.  Its encoding holds the shares of its
    characters and of pairs of character kinds, its length, its mean word
    length and its share of distinct words.  A text without words is one empty
    passage.
    """
    passages, extra, first = [], [], []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        first.append(len(passages))
        for at in range(0, max(len(words), 1), PASSAGE_WORDS):
            part = words[at:at + PASSAGE_WORDS]
            passages.append(b" ".join(part) + b" ")
            extra.append((len(part) / PASSAGE_WORDS, min(len(passages[-1]) / (len(part) + 1), 40) / 40, len(set(part)) / max(len(part), 1)))
    rows = np.empty((len(passages), WIDTH), dtype=np.float32)
    for at in range(0, len(passages), 1_024):
        some = passages[at:at + 1_024]
        sizes = np.array(list(map(len, some)))
        codes = np.frombuffer(b"".join(some), dtype=np.uint8)
        owner = np.repeat(np.arange(len(some)), sizes)
        kinds = KINDS[codes].astype(np.int64)
        single = np.bincount(owner * SINGLES + np.minimum(codes, 128), minlength=len(some) * SINGLES).reshape(len(some), -1)
        pair = np.bincount(owner[1:] * PAIRS + kinds[:-1] * 8 + kinds[1:], minlength=len(some) * PAIRS).reshape(len(some), -1)
        rows[at:at + 1_024, :-EXTRA] = np.sqrt(np.hstack([single, pair]) / sizes[:, None])
    if passages:
        rows[:, -EXTRA:] = extra
    return rows, np.array(first, dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Gated attention over passages and a logistic score of their weighted sum."""

    middle: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def attend(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        signal, gate = np.tanh(rows @ w["signal"]), _sigmoid(rows @ w["gate"])
        energy = (signal * gate) @ w["attention"]
        sizes = np.diff(np.append(first, len(rows)))
        power = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), sizes))
        share = power / np.repeat(np.add.reduceat(power, first), sizes)
        bags = np.add.reduceat(rows * share[:, None], first, axis=0)
        return signal, gate, sizes, share, bags

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance of label 1 for each text."""
        if not texts:
            return np.empty(0)
        rows, first = encode(texts)
        bags = self.attend((rows - self.middle) / self.scale, first)[-1]
        return _sigmoid(bags @ self.weights["score"] + self.weights["bias"])

    @classmethod
    def fit(cls, texts: list[str | None], labels: np.ndarray, units: int = 16, steps: int = 300, rate: float = 0.01,
            decay: float = 1e-3, seed: int = 1) -> QualityModel:
        """Learn attention and score together from document labels by gradient descent (Adam)."""
        random = np.random.default_rng(seed)
        weights = {"signal": random.normal(0, 0.05, (WIDTH, units)), "gate": random.normal(0, 0.05, (WIDTH, units)),
                   "attention": random.normal(0, 0.05, units), "score": np.zeros(WIDTH), "bias": np.zeros(())}
        rows, first = encode(texts)
        model = cls(rows.mean(axis=0) if len(rows) else np.zeros(WIDTH), rows.std(axis=0) + 0.01 if len(rows) else np.ones(WIDTH),
                    {k: v.astype(np.float32) for k, v in weights.items()})
        if not len(rows):
            return model
        rows, weights = (rows - model.middle) / model.scale, model.weights
        speed, size = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            signal, gate, sizes, share, bags = model.attend(rows, first)
            miss = (_sigmoid(bags @ weights["score"] + weights["bias"]) - labels) / len(labels)
            pull = share * np.repeat(miss, sizes) * (rows @ weights["score"] - np.repeat(bags @ weights["score"], sizes))
            onto = pull[:, None] * weights["attention"]
            slopes = {"signal": rows.T @ (onto * gate * (1 - signal**2)), "gate": rows.T @ (onto * signal * gate * (1 - gate)),
                      "attention": (signal * gate).T @ pull, "score": bags.T @ miss + decay * weights["score"], "bias": miss.sum()}
            for k, slope in slopes.items():
                speed[k] = 0.9 * speed[k] + 0.1 * slope
                size[k] = 0.999 * size[k] + 0.001 * slope**2
                weights[k] = (weights[k] - rate * (speed[k] / (1 - 0.9**step)) / (np.sqrt(size[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 6_000, sample_bytes: int = 256 << 20, seed: int = 1) -> QualityModel:
    """Learn from at most ``sample_docs`` labelled documents, drawn by the hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label`` (0 or 1).  Texts are taken whole, in the order drawn, and one
    that would bring them above ``sample_bytes`` together is passed over.  The bounds keep the sample within
    the driver's memory; rows with a null label or id are left out, and of an
    id's labels the largest counts.  Without any label every score is 1/2.
    """
    drawn = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
             .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")).orderBy("turn", "doc_id").limit(sample_docs))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
                         .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")))
    chosen, left = [], sample_bytes
    for doc in sample.groupBy("turn", "doc_id").agg(F.sum("size").alias("size")).orderBy("turn", "doc_id").collect():
        if doc["size"] <= left:
            chosen.append(doc["doc_id"])
            left -= doc["size"]
    taken = (sample.where(F.col("doc_id").isin(chosen)).orderBy("doc_id").select("text", "label")
             .limit(2 * sample_docs).toArrow())
    return QualityModel.fit(taken["text"].to_pylist(), taken["label"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the chance of label 1, to every document.

    Null and empty texts are scored as one empty passage; other columns are
    kept, and an earlier ``score`` replaced.  An empty table stays empty.
    """
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            scores = np.concatenate([np.empty(0), *(model.score(texts[at:at + 512]) for at in range(0, len(texts), 512))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(score, widened(kept, "score double"))

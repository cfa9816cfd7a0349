"""Softmax regression on sparse vectors, fitted on raw counts.

Scaling every feature to equal variance, as MLlib does inside, makes the
penalty of a rare term as large as the term is rare: the more text, the more
steps a fit takes.  On unscaled counts the penalty is the same for every
weight, and the number of steps does not depend on the number of rows.  Each
step is one pass over the rows, kept as blocks on the executors; only weights
and gradients travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from qualis.session import ship_package

BLOCK_ROWS = 4096
GAP = 1e-5  # the loss reached is above the minimum by about this share of it at most
MAX_STEPS = 500
MEMORY = 10


class Block(NamedTuple):
    """Rows of sparse vectors: each row's class, its number of entries, and all entries one after another."""

    classes: np.ndarray
    sizes: np.ndarray
    at: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """``[rows, K]`` from ``weights [K, features + 1]``, whose last column holds the intercepts."""
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.stack([np.bincount(row, self.values * w[self.at], len(self.sizes)) + w[-1] for w in weights], axis=1)

    def loss_and_gradient(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = self.margins(weights)
        margins -= margins.max(axis=1, keepdims=True)
        chances = np.exp(margins)
        total = chances.sum(axis=1)
        rows = np.arange(len(total))
        loss = float((np.log(total) - margins[rows, self.classes]).sum())
        chances /= total[:, None]
        chances[rows, self.classes] -= 1
        gradient = np.stack([np.bincount(self.at, self.values * np.repeat(c, self.sizes), weights.shape[1]) for c in chances.T])
        gradient[:, -1] = chances.sum(axis=0)
        return loss, gradient


def blocks(rows: Iterable) -> Iterator[Block]:
    """Blocks of ``(class, sparse vector)`` rows."""
    rows = iter(rows)
    while part := list(islice(rows, BLOCK_ROWS)):
        yield Block(np.array([r[0] for r in part]), np.array([len(r[1].indices) for r in part]),
                    np.concatenate([r[1].indices for r in part]), np.concatenate([r[1].values for r in part]))


def _added(parts: Iterable[Block], weights: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    loss, gradient = 0.0, np.zeros_like(weights)
    for block in parts:
        more, change = block.loss_and_gradient(weights)
        loss += more
        gradient += change
    yield loss, gradient


def fit_softmax(train: DataFrame, num_classes: int, num_features: int, penalty: float) -> tuple[np.ndarray, float]:
    """Weights ``[K, features + 1]``, intercepts last, and the loss they reach on ``train``: ``(class, sparse vector)`` rows.

    The loss is the mean negative log-likelihood plus ``penalty`` times the sum
    of all squared weights; intercepts are free.
    """
    ship_package(train.sparkSession)
    context = train.sparkSession.sparkContext
    # One gradient for each core, not for each part of the input, is sent in a step.
    held: RDD = train.rdd.mapPartitions(blocks).coalesce(context.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    rows = held.map(lambda b: len(b.classes)).sum()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = context.broadcast(weights)
        loss, gradient = held.mapPartitions(lambda parts: _added(parts, sent.value)).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        sent.destroy()
        free = weights.copy()
        free[:, -1] = 0
        return loss / rows + penalty * float((free**2).sum()), gradient / rows + 2 * penalty * free

    # Where every curvature is at least 2 * penalty, the minimum is at most |gradient|^2 / (4 * penalty) below.
    found = minimize(loss_and_gradient, np.zeros((num_classes, num_features + 1)),
                     lambda loss, gradient: float((gradient**2).sum()) <= 4 * penalty * GAP * loss)
    held.unpersist()
    return found


def minimize(loss_and_gradient: Callable, at: np.ndarray, done: Callable) -> tuple[np.ndarray, float]:
    """The minimum of a smooth convex function by L-BFGS: its place and value."""
    loss, gradient = loss_and_gradient(at)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(MAX_STEPS):
        if done(loss, gradient):
            break
        way, shares = -gradient, []
        for moved, turned, product in reversed(past):
            shares.append(float((moved * way).sum()) / product)
            way = way - shares[-1] * turned
        if past:
            way = way * (past[-1][2] / float((past[-1][1] ** 2).sum()))
        for moved, turned, product in past:
            way = way + (shares.pop() - float((turned * way).sum()) / product) * moved
        slope, length = float((gradient * way).sum()), 1.0 if past else min(1.0, 1 / float(np.abs(gradient).sum()))
        while True:
            new_loss, new_gradient = loss_and_gradient(at + length * way)
            if new_loss <= loss + 1e-4 * length * slope:
                break
            if length < 1e-10:  # no lower value within the precision of doubles
                return at, loss
            length /= 2
        moved, turned = length * way, new_gradient - gradient
        product = float((moved * turned).sum())
        if product > 0:
            past = [*past, (moved, turned, product)][-MEMORY:]
        at, loss, gradient = at + moved, new_loss, new_gradient
    return at, loss


def predicted(rows: DataFrame, weights: np.ndarray) -> RDD:
    """``((label, class), n)``: how often each class is the most probable one, for ``(label, sparse vector)`` rows."""
    sent = rows.sparkSession.sparkContext.broadcast(weights)

    def count(part: Iterable) -> Iterator[tuple]:
        for block in blocks(part):
            for label, best in zip(block.classes, block.margins(sent.value).argmax(axis=1).tolist(), strict=True):
                yield (str(label), best), 1

    return rows.rdd.mapPartitions(count).reduceByKey(lambda a, b: a + b)

"""How filters interact: what each removes in every order, from decision diagrams.

Every document has a failure mask, one bit for each filter.  The masks of a
part are counted, and the counts kept as a decision diagram: one level for each
filter, a branch for documents that pass it and one for those that fail it, and
on every node the number of documents below it.  Exchanging two neighbouring
levels rebuilds only their nodes, so all orders are reached by one exchange
each.  In every order the path on which all filters pass tells what each step
keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = 2**63 - 1  # a null id comes after all others
COUNTS = ("n", "good", "toxic")
STEPS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


@dataclass(eq=False)
class Node:
    """Documents that agree on all filters above: how many, how many good ones, how many toxic ones."""

    weight: tuple[int, int, int]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """A decision diagram over counted failure masks; equal parts of it are one node."""

    def __init__(self, counts: dict[int, tuple[int, int, int]], filters: str):
        self.order = list(filters)
        self.nodes: dict[tuple, Node] = {}
        level = [self.nodes.setdefault((w,), Node(w)) for w in (counts.get(m, (0, 0, 0)) for m in range(2 ** len(filters)))]
        while len(level) > 1:  # the highest bit is the lowest level
            half = len(level) // 2
            level = [self.join(p, f) for p, f in zip(level[:half], level[half:], strict=True)]
        self.root = level[0]

    def join(self, passed: Node, failed: Node) -> Node:
        known = self.nodes.get((passed, failed))
        if known is None:
            weight = tuple(p + f for p, f in zip(passed.weight, failed.weight, strict=True))
            known = self.nodes[passed, failed] = Node(weight, passed, failed)
        return known

    def exchange(self, level: int) -> None:
        """Exchange ``level`` with the one below it."""
        rebuilt: dict[Node, Node] = {}

        def rebuild(node: Node, above: int) -> Node:
            if node not in rebuilt:
                p, f = node.passed, node.failed
                rebuilt[node] = (self.join(rebuild(p, above - 1), rebuild(f, above - 1)) if above else
                                 self.join(self.join(p.passed, f.passed), self.join(p.failed, f.failed)))
            return rebuilt[node]

        self.root = rebuild(self.root, level)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def all_pass_path(self) -> list[Node]:
        """The node before each step: the documents that passed all filters so far."""
        path, node = [], self.root
        while node.passed:
            path.append(node)
            node = node.passed
        return path


def neighbour_exchanges(n: int) -> Iterator[int]:
    """Exchanges of neighbours that lead through all orders of ``n`` things, each once.

    The last thing travels through every order of the others, from one end to
    the other and back.
    """
    down = True
    for other in [*neighbour_exchanges(n - 1), None] if n > 1 else []:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if other is not None:
            yield other + down  # the traveller stands before or behind the others
        down = not down


def part_steps(part: str, counts: dict[int, tuple[int, int, int]], filters: str) -> Iterator[tuple]:
    """The rows of :func:`audit` for one part."""
    diagram = Diagram(counts, filters)
    orders = {"".join(diagram.order): diagram.all_pass_path()}
    for level in neighbour_exchanges(len(filters)):
        diagram.exchange(level)
        orders["".join(diagram.order)] = diagram.all_pass_path()
    removed = {(order, name): node.failed.weight[0] for order, path in orders.items() for name, node in zip(order, path, strict=True)}
    shapley = {name: sum(removed[order, name] for order in orders) for name in filters}
    # A filter that comes first meets all that fail it; one that comes last, those that fail it alone.
    failing = {order[0]: removed[order, order[0]] for order in orders}
    alone = {order[-1]: removed[order, order[-1]] for order in orders}
    for order, path in orders.items():
        for step, (name, node) in enumerate(zip(order, path, strict=True), 1):
            n, good, toxic = node.failed.weight
            yield part, order, step, node.passed.weight[0], n, failing[name] - n, alone[name], good, toxic, shapley[name]


def failure_masks(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str | None) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by what they fail; bit ``i`` of the mask is the ``i``-th filter.

    Only ids, masks and digests leave the scan.  ``repeats``, the last filter,
    fails all documents but the first of each text, so the first ones are
    looked up, one for each text however many copies it has, and moved over.
    """
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    known = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in COUNTS[1:]])
    rows = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"),
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
            .join(known, "doc_id", "left")
            .groupBy("digest", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "part", "mask")
            .agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:]]))
    if repeats:
        bit = 1 << len(filters)
        first = (rows.groupBy("digest", "doc_id").agg(F.collect_list(F.struct("part", "mask", *COUNTS)).alias("held"))
                 .groupBy("digest").agg(F.min_by("held", "doc_id").alias("held")).select(F.inline("held")))
        back = first.select("part", (F.col("mask") + bit).alias("mask"), *[(-F.col(c)).alias(c) for c in COUNTS])
        rows = rows.select("part", (F.col("mask") + bit).alias("mask"), *COUNTS).unionByName(first).unionByName(back)
    return rows.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str | None = None) -> DataFrame:
    """What every filter removes at every step of every order, for each source.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns may serve the
    filters.  ``labels`` has ``doc_id``, ``good`` and ``toxic`` (0 or 1).
    ``filters`` maps one-letter names to the condition on which a document
    fails; ``repeats`` names one more filter, which fails a text equal to that
    of any smaller id.  Returns

    ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``

    with one row for each source, order and step.  ``redundant`` counts
    documents failing the step's filter that were removed before,
    ``unique_fails`` those that fail no other, and ``shapley`` is what the
    filter removes in all orders together.

    A null source is the empty one, a null text is empty, a null condition
    passes, documents without labels are neither good nor toxic, and a null id
    comes after all others.  Rows sharing an id count each and don't repeat
    each other; of labels sharing an id the larger count.  An empty table
    gives no rows.  There are as many orders as the factorial of the number
    of filters.
    """
    names = "".join(filters) + (repeats or "")
    masks = (failure_masks(docs, labels, filters, repeats).groupBy("part")
             .agg(F.collect_list(F.struct("mask", *COUNTS)).alias("masks")))  # at most 2 ** filters

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held in zip(batch["part"].to_pylist(), batch["masks"].to_pylist(), strict=True):
                counts = {m["mask"]: tuple(m[c] for c in COUNTS) for m in held}
                yield pa.RecordBatch.from_pydict(dict(zip(STEPS, zip(*part_steps(part, counts, names), strict=True), strict=True)))

    kinds = ", ".join(f"{c} {'string' if c in STEPS[:2] else 'bigint'}" for c in STEPS)
    return masks.mapInArrow(expand, kinds).withColumn("step", F.col("step").cast("int"))

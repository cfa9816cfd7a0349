"""The audit of filter orders against removing documents one order at a time."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from qualis.llm import audit
from qualis.llm.queries import filter_audit
from tests.conftest import write_tables

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def failed_filters(text: str, repeated: bool) -> str:
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text), "E": repeated}
    return "".join(name for name, fail in fails.items() if fail)


def plain_audit(docs: list[tuple], labels: dict) -> Counter:
    ids: dict[str, float] = {}
    for i, text, *_ in docs:
        ids[text or ""] = min(ids.get(text or "", float("inf")), float("inf") if i is None else i)
    parts: dict[str, list] = {}
    for i, text, _, source, _ in docs:
        repeated = (float("inf") if i is None else i) > ids[text or ""]
        parts.setdefault(source or "", []).append((failed_filters(text or "", repeated), *labels.get(i, (0, 0))))
    rows = []
    for part, held in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = held
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shapley[part, name] += len(gone)
                failing = [d for d in held if name in d[0]]
                rows.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), sum(d[0] == name for d in failing),
                             sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone), name))
        rows = [(*r[:-1], shapley[part, r[-1]]) if r[0] == part else r for r in rows]
    return Counter(rows)


def test_every_step_equals_filtering_in_turn(spark, tmp_path):
    rng = random.Random(7)
    # Made-up texts that fail any mix of the filters.
    texts = []
    for _ in range(150):
        vocabulary = [f"w{i}" for i in range(rng.choice([12, 400]))]
        parts = rng.choices(vocabulary, k=rng.choice([20, 70]))
        text = " ".join(parts) + rng.choice(["", " SHOUTED WORDS AND MORE OF THEM", " 50%", "\n#"])
        texts.append(rng.choice(texts) if texts and rng.random() < 0.3 else text)
    docs = [(i, t, None, ["a", "b", None, ""][i % 4], i) for i, t in enumerate(texts)]
    docs += [(200, None, None, "a", 0), (201, "", None, "c", 0), docs[5], docs[5], (None, texts[0], None, "a", 0),
             (None, "only without an id", None, "b", 0), (0, texts[0], None, "b", 0), (202, "É" * 60, None, "a", 0)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(999, 1, 1), (None, 1, 1)]
    folder = write_tables(spark, tmp_path, {"documents": (docs, DOCS), "labels": (labels, LABELS)})
    got = Counter(map(tuple, filter_audit(spark, folder).collect()))
    assert got == plain_audit(docs, {i: (q, t) for i, q, t in labels if i is not None})


def test_no_documents_and_clashing_columns(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id bigint, good int, toxic int")
    docs = spark.createDataFrame([(1, "a", "s", 5, 6, 7)], "doc_id bigint, text string, source string, mask int, n int, part int")
    got = audit.audit(docs, labels, {"X": F.col("n") > 5, "Y": F.lit(None).cast("boolean")}).collect()
    assert sorted(map(tuple, got)) == [("s", "XY", 1, 0, 1, 0, 1, 1, 1, 2), ("s", "XY", 2, 0, 0, 0, 0, 0, 0, 0),
                                       ("s", "YX", 1, 1, 0, 0, 0, 0, 0, 0), ("s", "YX", 2, 0, 1, 0, 1, 1, 1, 2)]
    assert audit.audit(docs.limit(0), labels, {"X": F.lit(True)}, "E").count() == 0


def test_exchanges_lead_through_every_order():
    for n in range(1, 7):
        order, seen = list(range(n)), {tuple(range(n))}
        exchanges = list(audit.neighbour_exchanges(n))
        for at in exchanges:
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == len(exchanges) + 1 == len(list(permutations(range(n))))

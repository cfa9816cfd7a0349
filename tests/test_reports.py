"""Reports recomputed in plain Python, and jobs on tables without anything to learn from."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from qualis.operators import metrics as M
from qualis.plans import classify, gaussian, logistic, reports, saved
from qualis.sources.tables import read_table
from qualis.streaming.sinks import BatchLog
from tests.conftest import write_tables

QUESTIONS = "Id bigint, Title string, Body string, Tags string, CreationDate timestamp_ntz, Y string"


def tables(spark, folder):
    words = {r["word"].lower() for r in read_table(spark, str(folder), "stop_words").collect()}

    def rows(name):
        found = {}
        for r in read_table(spark, str(folder), name).collect():
            text = f"{r['Title'] or ''} {r['Body'] or ''}"
            found[r["Id"]] = (r, text, Counter(t for t in re.findall("[a-z0-9_]+", text.lower()) if t not in words))
        return found

    return rows("train_questions"), rows("valid_questions")


def plain_scores(train, counts):
    """Smoothing-1 scores by class of a question's term counts; ``train`` lists (classes, term counts)."""
    n, terms, totals = Counter(), defaultdict(Counter), Counter()
    for classes, found in train:
        for c in classes:
            n[c] += 1
            terms[c].update(found)
    vocabulary = set().union(*[found for _, found in train])
    for c in n:
        totals[c] = terms[c].total()
    return {c: math.log((n[c] + 1) / (n.total() + len(n)))
            + sum(x * math.log((terms[c][t] + 1) / (totals[c] + len(vocabulary))) for t, x in counts.items() if t in vocabulary) for c in n}


def test_suggested_tags(spark, small_dir):
    train, valid = tables(spark, small_dir)
    learned = [(set(re.findall("<([^>]+)>", r["Tags"])), found) for r, _, found in train.values()]
    got = defaultdict(list)
    for r in reports.suggest_tags(spark, str(small_dir)).orderBy("Id", "rank").collect():
        got[r["Id"]].append((r["rank"], r["tag"], r["correct"]))
    assert got.keys() == valid.keys()
    for i in random.Random(1).sample(sorted(valid), 12):
        row, _, found = valid[i]
        scores = plain_scores([(tags, terms) for tags, terms in learned if tags], found)
        best = sorted(scores, key=lambda tag: (-round(scores[tag], 6), tag))[:3]
        assert got[i] == [(n, tag, tag in re.findall("<([^>]+)>", row["Tags"])) for n, tag in enumerate(best, 1)]


def test_evaluation_without_shared_texts(spark, small_dir):
    pool = [(i, text, r["Y"], found) for part in tables(spark, small_dir) for i, (r, text, found) in part.items() if r["Y"]]
    first = {}
    for i, text, *_ in pool:
        first[text] = min(i, first.get(text, i))
    sides = {True: [], False: []}
    for _, text, label, found in pool:
        sides[int(hashlib.md5(f"1234:{first[text]}".encode()).hexdigest()[:8], 16) % 100 < 70].append((label, found))
    sizes = Counter(label for label, _ in sides[True])
    order = sorted(sizes, key=lambda c: (-sizes[c], c))
    learned, hits = [([label], found) for label, found in sides[True]], 0
    for label, found in sides[False]:
        scores = plain_scores(learned, found)
        hits += max(order, key=lambda c: (scores[c], -order.index(c))) == label
    got = reports.evaluate_without_reposts(spark, str(small_dir)).first()
    assert (got["train_size"], got["test_size"]) == (len(sides[True]), len(sides[False]))
    assert got["accuracy"] == pytest.approx(hits / len(sides[False])) == got["weighted_recall"]


def test_nothing_to_learn_from_is_said_clearly(spark, tmp_path):
    rows = [(1, "a question", "", "<a>", None, "HQ")]
    folder = write_tables(spark, tmp_path, {"train_questions": ([], QUESTIONS), "valid_questions": (rows, QUESTIONS), "stop_words": ([], "line_no int, word string")})
    for job in (classify.classify_questions, classify.holdout_metrics_multinomial, gaussian.fit_gaussian_question_model,
                gaussian.gaussian_holdout_metrics, logistic.classify_questions_logistic, saved.predict_with_saved_model,
                reports.question_feedback, reports.suggest_tags):
        with pytest.raises(ValueError, match="no labelled training questions"):
            job(spark, folder)


def test_roc_area_of_many_scores_uses_many_tasks(spark):
    scored = spark.range(40_000).select((F.col("id") % 2).alias("g"), F.rand(3).alias("p")).withColumn("y", F.rand(4) < F.col("p"))
    rows = scored.collect()
    got = {r["g"]: r["area_under_roc"] for r in M.area_under_roc(scored, "p", F.col("y"), keys=["g"]).collect()}
    for g in (0, 1):
        ordered = sorted((r["p"], r["y"]) for r in rows if r["g"] == g)
        below = wins = 0
        for _, y in ordered:
            below, wins = below + (not y), wins + (below if y else 0)
        assert got[g] == pytest.approx(wins / below / (len(ordered) - below))


def test_settled_logs_need_no_batches(spark, tmp_path):
    import shutil
    schema = "k string, v int"
    for name, log, want in (("newest", BatchLog(str(tmp_path / "a/log"), ["k"]), [("a", 2), ("b", 1)]),
                            ("sum", BatchLog(str(tmp_path / "b/log"), ["k"], added="v"), [("a", 3), ("b", 1)])):
        log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), -1)
        log.write(spark.createDataFrame([("a", 2)], schema), 0)
        log.settle(spark)
        shutil.rmtree(log.path)
        for given in (None, schema):
            assert sorted(map(tuple, log.read(spark, given).collect())) == want, name
        assert log.has(spark, -1) and not log.has(spark, 1)
        log.write(spark.createDataFrame([("b", 5)], schema), 1)
        assert sorted(map(tuple, log.read(spark).collect())) == [want[0], ("b", 5 if name == "newest" else 6)]

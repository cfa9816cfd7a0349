"""Multinomial and Gaussian Naive Bayes on a tiny hand-checked corpus, metrics, and MLlib parity."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from qualis.operators import metrics as M
from qualis.plans import classify, gaussian
from tests.conftest import write_tables

Q = "Id bigint, Title string, Body string, Tags string, CreationDate timestamp_ntz, Y string"
T0 = datetime.datetime(2016, 1, 1)
# Invented training questions: the text carries the words, the class is made up for the test.
TRAIN = [(1, "spark join spark", "", "<a>", T0, "HQ"), (2, "spark plan", "", "<a>", T0, "HQ"),
         (3, "help urgent help", "", "<a>", T0, "LQ_CLOSE"), (4, "help join", "", "<a>", T0, "LQ_EDIT")]
TEXTS = ["spark join", "help urgent", "help join", "plan urgent", "unseen"]
SCORES_1 = [[-3.373027, -5.411646, -4.451436], [-5.452468, -3.619887, -4.451436],
            [-4.759321, -4.313034, -3.758289], [-4.759321, -4.718499, -5.144583],
            [-0.847298, -1.252763, -1.252763]]
INF = float("-inf")
SCORES_0 = [[-2.813411, INF, INF], [INF, -2.890372, INF], [INF, INF, -2.772589], [INF, INF, INF],
            [-0.693147, -1.386294, -1.386294]]


@pytest.fixture(scope="module")
def toy(spark, tmp_path_factory):
    valid = [(10 + i, t, "", "<a>", T0, "HQ") for i, t in enumerate(TEXTS)]
    return write_tables(spark, tmp_path_factory.mktemp("toy"), {
        "train_questions": (TRAIN, Q), "valid_questions": (valid, Q),
        "stop_words": ([], "line_no int, word string")})


def _close(a, b, tol=1e-5):
    if math.isinf(b):
        return a == b
    return abs(a - b) <= tol


def test_vocabulary_and_labels(spark, toy):
    fit = classify.holdout_fit(spark, toy)
    assert [r["term"] for r in fit.vocab.orderBy("term_id").collect()] == ["help", "spark", "join", "plan", "urgent"]
    assert [(r["label"], r["label_index"]) for r in fit.labels.orderBy("label_index").collect()] == \
        [("HQ", 0), ("LQ_CLOSE", 1), ("LQ_EDIT", 2)]


@pytest.mark.parametrize("a,expected,preds", [(1.0, SCORES_1, [0, 1, 2, 1, 0]), (0.0, SCORES_0, [0, 1, 2, 0, 0])])
def test_multinomial_scores(spark, toy, a, expected, preds):
    fit = classify.fit_and_score(spark, toy, grid=[a], folds=1)
    rows = {r["Id"]: r for r in classify.validation_predictions(fit, 0).collect()}
    for i, (want, pred) in enumerate(zip(expected, preds)):
        r = rows[10 + i]
        assert all(_close(x, y) for x, y in zip(r["score"], want)), (TEXTS[i], r["score"], want)
        assert r["pred"] == pred


def test_model_table_laws(spark, toy):
    m = classify.fit_multinomial_model(spark, toy).collect()
    by = {}
    for r in m:
        by.setdefault(r["label"], []).append(math.exp(r["log_theta"]))
    for probs in by.values():
        assert abs(sum(probs) - 1) < 1e-9
    priors = {r["label"]: math.exp(r["log_prior"]) for r in m}
    assert abs(sum(priors.values()) - 1) < 1e-9
    assert abs(priors["HQ"] - 3 / 7) < 1e-9


def test_gaussian_fit(spark, toy):
    model = gaussian.fit_gaussian_question_model(spark, toy).collect()
    hq = {r["term"]: r for r in model if r["label"] == "HQ"}
    eps = 6.875e-10
    assert abs(hq["spark"]["prior"] - 0.5) < 1e-12
    for term, mean, var in [("help", 0, 0), ("spark", 1.5, 0.25), ("join", 0.5, 0.25), ("plan", 0.5, 0.25), ("urgent", 0, 0)]:
        assert abs(hq[term]["mean"] - mean) < 1e-12
        assert abs(hq[term]["variance"] - (var + eps)) < 1e-15


def test_weighted_metrics_and_auc(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    confusion = df.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    m = M.weighted_metrics(confusion, []).first()
    assert abs(m["accuracy"] - 0.5) < 1e-6
    assert abs(m["weighted_f1"] - 0.466667) < 1e-6
    assert abs(m["weighted_precision"] - 0.444444) < 1e-6
    assert abs(m["weighted_recall"] - 0.5) < 1e-6
    auc = M.area_under_roc(df, "prediction", F.col("label") != 0).first()["area_under_roc"]
    assert abs(auc - 0.666667) < 1e-6


def _vectors(spark, feats, size):
    from pyspark.ml.linalg import SparseVector, VectorUDT

    @F.udf(VectorUDT())
    def vec(ids, counts):
        return SparseVector(size, ids, [float(c) for c in counts])
    return feats.select("split", "Id", F.col("label_index").cast("double").alias("label"),
                        vec("term_ids", "counts").alias("features"))


def test_multinomial_matches_mllib(spark, small_dir):
    from pyspark.ml.classification import NaiveBayes
    from qualis.operators import features as FT
    docs = FT.load_documents(spark, str(small_dir), "ascii", "file", distinct=True)
    vocab = FT.frequency_vocabulary(docs)
    feats = FT.question_features(docs, vocab, FT.frequency_label_index(docs))
    data = _vectors(spark, feats, vocab.count())
    # Training rows repeated under one Id count once per stored copy, as in the job.
    copies = docs.select("split", "Id", F.col("copies").alias("count"))
    train = data.where("split = 'train' AND label IS NOT NULL").join(copies, ["split", "Id"]) \
        .select("label", "features", F.explode(F.array_repeat(F.lit(1), F.col("count").cast("int"))).alias("_"))
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    theirs = {r["Id"]: r["prediction"] for r in model.transform(data.where("split = 'valid'")).collect()}
    ours = {r["Id"]: r["prediction_index"] for r in classify.score_questions_multinomial(spark, str(small_dir)).collect()}
    assert theirs.keys() == ours.keys()
    assert all(int(theirs[k]) == ours[k] for k in ours)


def test_gaussian_matches_mllib(spark, small_dir):
    from pyspark.ml.classification import NaiveBayes
    from qualis.operators import features as FT
    docs = FT.load_documents(spark, str(small_dir), "unicode", "file", distinct=True)
    vocab = FT.alphabetical_vocabulary(docs)
    feats = FT.question_features(docs, vocab, FT.alphabetical_label_index(docs), capped=False)
    data = _vectors(spark, feats, vocab.count())
    copies = docs.select("split", "Id", F.col("copies").alias("count"))
    train = data.where("split = 'train' AND label IS NOT NULL").join(copies, ["split", "Id"]) \
        .select("label", "features", F.explode(F.array_repeat(F.lit(1), F.col("count").cast("int"))).alias("_"))
    model = NaiveBayes(modelType="gaussian").fit(train)
    theirs = {r["Id"]: r["prediction"] for r in model.transform(data.where("split = 'valid'")).collect()}
    ours = {r["Id"]: r["prediction_index"] for r in gaussian.score_questions_gaussian(spark, str(small_dir)).collect()}
    assert theirs.keys() == ours.keys()
    agree = sum(int(theirs[k]) == ours[k] for k in ours)
    assert agree == len(ours)


@pytest.mark.parametrize("fits", [True, False])
def test_any_number_of_classes_scores_alike(spark, small_dir, monkeypatch, fits):
    from qualis.operators import multinomial as NB

    def results():
        scored = classify.score_questions_multinomial(spark, str(small_dir)).orderBy("Id").collect()
        confusion = sorted(map(tuple, classify.per_fold_confusion(spark, str(small_dir)).collect()))
        return scored, confusion

    few, confusion = results()
    monkeypatch.setattr(NB, "SUMMED_CLASSES", 1)  # three classes are many now
    monkeypatch.setattr(NB, "MATRIX_CELLS", 100)
    monkeypatch.setattr(NB, "BROADCAST_BYTES", NB.BROADCAST_BYTES if fits else 0)
    many, same_confusion = results()
    assert same_confusion == confusion and len(many) == len(few)
    for a, b in zip(few, many, strict=True):
        assert a[:4] == b[:4] and all(_close(x, y, 1e-6) for x, y in zip(a["scores"], b["scores"], strict=True))


def test_many_classes_are_scored_where_the_text_is_read(spark, toy, monkeypatch, capsys):
    from qualis.operators import multinomial as NB
    monkeypatch.setattr(NB, "SUMMED_CLASSES", 1)
    fit = classify.fit_and_score(spark, toy, grid=[1.0], folds=1)
    asked = fit.docs.where("split = 'valid'").withColumn("model", F.lit(NB.FULL_MODEL))
    NB.score_rows(asked, fit.models, [1.0], ["Id"]).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Generate" not in plan and "Join" not in plan  # no row for each term


@pytest.mark.parametrize("cells", [1, 12, 1 << 22])
def test_terms_are_counted_under_every_tag(spark, monkeypatch, cells):
    from qualis.operators import multinomial as NB
    monkeypatch.setattr(NB, "MATRIX_CELLS", cells)
    # Made-up questions: one without a word, some words repeated.
    docs = [(["x", "y", "x"], ["a", "b"]), ([], ["a"]), (["y"], ["c"]), (["z", "x"], ["b", "c", "a"])]
    labels = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "label string, label_index int")
    got = NB.shared_term_counts(spark.createDataFrame(docs, "tokens array<string>, tags array<string>").coalesce(1), labels).collect()
    every, tagged = Counter(), Counter()
    for r in got:
        every[r["term"]] += r["n"]
        for label, n in zip(r["labels"], r["counts"], strict=True):
            tagged[r["term"], "abc"[label]] += n
    assert every == Counter(t for tokens, _ in docs for t in tokens)
    assert tagged == Counter((t, tag) for tokens, tags in docs for t in tokens for tag in tags)
    assert cells < 1 << 22 or len(got) == 3  # a task sends each term once, not once for each tag


def test_a_thousand_classes_are_tuned(spark, tmp_path):
    # Made-up questions: each class has a word of its own.
    rows = [(i, f"word{i % 1000} common", "", "<a>", T0, f"class{i % 1000}") for i in range(6_000)]
    folder = write_tables(spark, tmp_path, {"train_questions": (rows, Q), "valid_questions": ([(10_000 + r[0], *r[1:]) for r in rows[:1_000]], Q),
                                            "stop_words": ([], "line_no int, word string")})
    assert classify.classify_questions(spark, folder).first()["accuracy"] == 1

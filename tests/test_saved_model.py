"""Models that are saved, updated, aged or of another kind."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualis.plans import classify, logistic, reports, saved, streams
from qualis.sources.tables import read_table
from tests.conftest import write_tables

QUESTIONS = "Id bigint, Title string, Body string, Tags string, CreationDate timestamp_ntz, Y string"


def test_saved_model_predicts_like_the_tuned_job(spark, small_dir, tmp_path):
    folder = str(tmp_path / "model")
    saved.save_tuned_model(spark, str(small_dir), folder)
    got = saved.predict_with_saved_model(spark, str(small_dir), folder)
    rows = read_table(spark, str(small_dir), "valid_questions").where("Y IS NOT NULL").select("Id", "Y")
    accuracy = rows.join(got, "Id").agg(F.avg((F.col("Y") == F.col("prediction")).cast("int"))).first()[0]
    assert accuracy == pytest.approx(classify.classify_questions(spark, str(small_dir)).first()["accuracy"])
    # A question predicted alone gets the same row.
    model = saved.load_model(spark, folder)
    words = [r[0] for r in read_table(spark, str(small_dir), "stop_words").select(F.lower("word")).distinct().collect()]
    one = got.orderBy("Id").first()
    alone = saved.predict(read_table(spark, str(small_dir), "valid_questions").where(F.col("Id") == one["Id"]), model, words)
    assert alone.collect() == [one]


def test_update_resumes_without_counting_twice(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    first = sorted(streams.update_model_from_stream(spark, str(small_dir), out).collect())
    assert sorted(streams.update_model_from_stream(spark, str(small_dir), out).collect()) == first


def test_backtest_equals_a_fit_on_the_earlier_years(spark, small_dir, tmp_path):
    got = {(r["cutoff_year"], r["test_year"]): r for r in reports.backtest_by_year(spark, str(small_dir)).collect()}
    cutoff, year = max(got)
    for name, keep in (("train_questions", F.year("CreationDate") < cutoff), ("valid_questions", F.year("CreationDate") == year),
                       ("stop_words", F.lit(True))):
        read_table(spark, str(small_dir), name).where(keep).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = classify.holdout_metrics_multinomial(spark, str(tmp_path)).first()
    row = got[cutoff, year]
    assert (row["accuracy"], row["weighted_f1"]) == pytest.approx((want["accuracy"], want["weighted_f1"]))
    assert row["train_rows"] == read_table(spark, str(tmp_path), "train_questions").where("Y IS NOT NULL").count()


def test_logistic_loss_is_the_minimum(spark, tmp_path):
    # Made-up questions with few terms, so that plain gradient descent finds the minimum.
    texts = [("a b", "HQ"), ("a a", "HQ"), ("b c", "LQ"), ("c c", "LQ"), ("a c", "HQ"), ("b", "XX")]
    rows = [(i, t, "", "<x>", None, y) for i, (t, y) in enumerate(texts)]
    folder = write_tables(spark, tmp_path, {"train_questions": (rows, QUESTIONS), "valid_questions": (rows, QUESTIONS),
                                            "stop_words": ([(1, "the")], "line_no int, word string")})
    got = logistic.classify_questions_logistic(spark, folder).first()
    x = np.array([[t.split().count(w) for w in "abc"] for t, _ in texts], dtype=float)
    y = np.array([[label == c for c in ("HQ", "LQ", "XX")] for _, label in texts], dtype=float)
    w, b = np.zeros((3, 3)), np.zeros(3)
    for _ in range(20_000):
        e = np.exp(x @ w + b)
        p = e / e.sum(axis=1, keepdims=True)
        w -= 0.2 * (x.T @ (p - y) / len(x) + 0.1 * w)
        b -= 0.2 * (p - y).mean(axis=0)
    loss = -np.log((p * y).sum(axis=1)).mean() + 0.05 * (w**2).sum()
    assert got["loss"] == pytest.approx(loss, rel=1e-3)
    assert got["accuracy"] == got["weighted_recall"]


def test_rare_terms_take_no_more_steps(spark, monkeypatch):
    from pyspark.ml.linalg import SparseVector

    from qualis.operators import regression
    monkeypatch.setattr(regression, "MAX_STEPS", 30)
    # Made-up rows: two common terms, and one that no other row has.
    rows = [(i % 2, SparseVector(402, [i % 2, 2 + i], [3.0, 1.0])) for i in range(400)]
    train = spark.createDataFrame(rows, ["class", "features"])
    weights, loss = regression.fit_softmax(train, 2, 402, 0.05)
    _, lower = regression.minimize(lambda w: _softmax_loss(rows, w), weights, lambda _, g: float((g**2).sum()) < 1e-16)
    assert loss == pytest.approx(lower, rel=1e-4)


def _softmax_loss(rows, weights):
    from qualis.operators.regression import blocks
    loss, gradient = next(blocks(rows)).loss_and_gradient(weights)
    free = np.hstack([weights[:, :-1], np.zeros((len(weights), 1))])
    return loss / len(rows) + 0.05 * (free**2).sum(), gradient / len(rows) + 0.1 * free

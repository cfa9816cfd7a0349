"""Gaussian Naive Bayes over term counts, kept sparse.

A document lacking a term counts 0 for it.  With ``n_c`` rows of class ``c``
and per-class sums ``S1 = sum x_t`` and ``S2 = sum x_t^2``:

    prior(c)  = n_c / N
    mean(c,t) = S1 / n_c
    var(c,t)  = S2 / n_c - mean^2 + eps,  eps = 1e-9 * max_t (whole-corpus variance of t)

    score(c)  = ln prior(c) - 1/2 sum_t [ln var(c,t) + (x_t - mean(c,t))^2 / var(c,t)]
              = base(c) - 1/2 sum_{t: x_t > 0} (x_t^2 - 2 x_t mean(c,t)) / var(c,t)
    base(c)   = ln prior(c) - 1/2 sum_t [ln var(c,t) + mean(c,t)^2 / var(c,t)]

``base`` is one aggregate over the model; scoring touches only the terms a
document contains, so no dense document-term matrix is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.operators.features import copies_of, number_of_classes, term_entries
from qualis.session import materialize

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def fit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, class_index, term, prior, mean, variance)`` for every class and training term.

    ``docs``: labelled training rows count, each ``copies`` times if there is
    such a column.  Terms are counted within each row, so the first shuffle
    carries sums by class and term only.
    """
    number_of_classes(labels)
    train = docs.where((F.col("split") == "train") & F.col("label").isNotNull()).withColumn("w", copies_of(docs))
    x = term_entries(train, "label", "w").where("term IS NOT NULL").withColumn("x", F.col("n").cast("double"))
    # Per-class sums are read twice (the variance floor and the model): written once.
    sums = materialize(x.groupBy("label", "term").agg(
        F.sum(F.col("w") * F.col("x")).alias("s1"), F.sum(F.col("w") * F.col("x") * F.col("x")).alias("s2")))
    overall = sums.groupBy("term").agg(F.sum("s1").alias("a1"), F.sum("s2").alias("a2"))
    n_all = labels.agg(F.sum("n").cast("double")).first()[0]
    eps = 1e-9 * (overall.agg(F.max(F.col("a2") / n_all - F.pow(F.col("a1") / n_all, 2))).first()[0] or 0.0)
    # Every (class, term) pair, zeros included, as in the result: each term is paired with all classes.
    classes = labels.agg(F.collect_list(F.struct("label", F.col("label_index").alias("class_index"), F.col("n").cast("double").alias("n")))).scalar()
    grid = overall.select("term", F.inline(classes))
    model = (grid.join(sums, ["label", "term"], "left")
             .select("label", F.col("class_index").cast("int"), "term",
                     (F.col("n") / n_all).alias("prior"),
                     (F.coalesce("s1", F.lit(0.0)) / F.col("n")).alias("mean"),
                     (F.coalesce("s2", F.lit(0.0)) / F.col("n")
                      - F.pow(F.coalesce("s1", F.lit(0.0)) / F.col("n"), 2) + F.lit(eps)).alias("variance")))
    return materialize(model)


class Scorer:
    """What scoring needs of a model, as two tables.

    ``terms``: ``(term, mean array[K], inv array[K])`` with ``inv = 1 / variance``;
    ``classes``: ``(class_index, label, base)``.
    """

    def __init__(self, terms: DataFrame, classes: DataFrame):
        self.terms, self.classes = terms, classes

    @classmethod
    def of(cls, model: DataFrame) -> Scorer:
        by_class = F.array_sort(F.collect_list(F.struct("class_index", "mean", (1.0 / F.col("variance")).alias("inv"))))
        terms = model.groupBy("term").agg(by_class.alias("c")).select("term", F.col("c.mean").alias("mean"), F.col("c.inv").alias("inv"))
        base = F.log(F.first("prior")) - 0.5 * F.sum(F.log("variance") + F.col("mean") * F.col("mean") / F.col("variance"))
        return cls(materialize(terms), materialize(model.groupBy("class_index", "label").agg(base.alias("base"))))

    def save(self, folder: str) -> None:
        """Write the two tables to the new folders ``terms`` and ``classes`` of ``folder``."""
        self.terms.write.parquet(f"{folder}/terms")
        self.classes.write.parquet(f"{folder}/classes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scorer:
        return cls(spark.read.parquet(f"{folder}/terms"), spark.read.parquet(f"{folder}/classes"))


def score(docs: DataFrame, model: Scorer) -> DataFrame:
    """``(split, Id, label, copies, scores, prediction_index, prediction)`` for every question.

    ``docs`` has one row per question with ``copies``.  The terms are broadcast
    only when they fit the broadcast limit; otherwise the join shuffles on the
    term and the adaptive planner splits skewed term partitions.
    """
    bases = [r["base"] for r in model.classes.orderBy("class_index").select("base").collect()]  # the model has as many columns
    K, terms = len(bases), model.terms
    if terms.count() * (16 * K + 64) <= BROADCAST_LIMIT_BYTES:
        terms = F.broadcast(terms)
    x = F.col("n").cast("double")
    sums = [F.coalesce(F.sum((x * x - 2 * x * F.col("mean")[k]) * F.col("inv")[k]), F.lit(0.0)) for k in range(K)]
    entries = term_entries(docs, "split", "Id", "label", "copies").join(terms, "term", "left")
    per_doc = entries.groupBy("split", "Id", "label", "copies").agg(F.array(*sums).alias("q"))
    scored = per_doc.select("split", "Id", "label", "copies", F.zip_with(F.array(*map(F.lit, bases)), "q", lambda b, q: b - 0.5 * q).alias("scores"))
    names = F.broadcast(model.classes.select(F.col("class_index").alias("prediction_index"), F.col("label").alias("prediction")))
    best = (F.array_position("scores", F.array_max("scores")) - 1).cast("int")
    return scored.withColumn("prediction_index", best).join(names, "prediction_index", "left").select(
        "split", "Id", "label", "copies", "scores", "prediction_index", "prediction")

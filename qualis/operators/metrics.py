"""Classification metrics computed from one confusion table.

Every metric is an aggregate of ``(label, prediction, n)`` cells, so the
scored rows are read once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.operators.ordering import sum_before


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def per_class_counts(confusion: DataFrame, keys: list[str], label: str = "label", pred: str = "prediction",
                     n: str = "n") -> DataFrame:
    """``keys + [cls, s, p, tp]``: true size, predicted size and hits per class."""
    as_true = confusion.select(*keys, F.col(label).alias("cls"), F.col(n).alias("s"), F.lit(0).cast("bigint").alias("p"),
                               F.when(F.col(label) == F.col(pred), F.col(n)).otherwise(0).alias("tp"))
    as_pred = confusion.select(*keys, F.col(pred).alias("cls"), F.lit(0).cast("bigint").alias("s"), F.col(n).alias("p"),
                               F.lit(0).cast("bigint").alias("tp"))
    return (as_true.unionByName(as_pred).groupBy(*keys, "cls")
            .agg(F.sum("s").alias("s"), F.sum("p").alias("p"), F.sum("tp").alias("tp")))


def weighted_metrics(confusion: DataFrame, keys: list[str], label: str = "label", pred: str = "prediction",
                     n: str = "n") -> DataFrame:
    """Accuracy and class-size-weighted F1, precision and recall per ``keys`` group.

    Per class with ``s`` true rows, ``p`` predicted rows and ``tp`` hits:
    precision ``tp/p`` (0 when ``p = 0``), recall ``tp/s``, F1 ``2tp/(s+p)``,
    each weighted by ``s`` over all rows of the group.
    """
    pc = per_class_counts(confusion, keys, label, pred, n)
    total = F.sum("s")
    return pc.groupBy(*keys).agg(
        _ratio(F.sum("tp"), total).alias("accuracy"),
        _ratio(F.sum(F.col("s") * _ratio(2 * F.col("tp"), F.col("s") + F.col("p"))), total).alias("weighted_f1"),
        _ratio(F.sum(F.col("s") * _ratio(F.col("tp"), F.col("p"))), total).alias("weighted_precision"),
        _ratio(F.sum(F.col("s") * _ratio(F.col("tp"), F.col("s"))), total).alias("weighted_recall"),
    )


def area_under_roc(scored: DataFrame, score: str, positive: Column, weight: str | None = None,
                   keys: list[str] | None = None) -> DataFrame:
    """ROC area per ``keys`` group: P(random positive scores above random negative), ties half.

    Computed from counts per distinct score: for each score value the
    negatives strictly below it come from a running sum over the distinct
    scores, which are ordered in ranges by many tasks.  Null when either class
    is empty.
    """
    keys = keys or []
    w = F.col(weight) if weight else F.lit(1)
    per_score = scored.groupBy(*keys, F.col(score).alias("score")).agg(
        F.sum(F.when(positive, w).otherwise(0)).alias("pos"),
        F.sum(F.when(~positive, w).otherwise(0)).alias("neg"))
    ranked = sum_before(per_score, [*keys, "score"], "neg", "neg_below")
    # The sum runs on over all groups; what came before a group is its least value.
    return ranked.groupBy(*keys).agg(
        F.when((F.sum("pos") > 0) & (F.sum("neg") > 0),
               (F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))) - F.sum("pos") * F.min("neg_below")).cast("double")
               / (F.sum("pos").cast("double") * F.sum("neg"))).alias("area_under_roc"))

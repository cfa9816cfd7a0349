"""Approximate summaries of the question corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions import text as T
from qualis.operators import features as FT
from qualis.sources.tables import question_rows, questions_table


def approx_distinct_terms(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct stop-word-filtered tokens (HyperLogLog++) per split and class."""
    docs = FT.load_documents(spark, tables_dir, "ascii", "file")
    marker = F.array(F.lit(None).cast("string"))
    e = docs.select("split", "label", F.explode(F.concat("tokens", marker)).alias("term"))
    return e.groupBy("split", "label").agg(
        F.count_if(F.col("term").isNull()).alias("rows"),
        F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 200, tracked: int = 100_000) -> DataFrame:
    """Tokens holding about 1% of the training corpus or more, with estimated counts.

    One mergeable sketch of ``tracked`` counters estimates the counts; terms
    are reported from 0.75% of all tokens on.
    """
    rows = questions_table(spark, tables_dir, "train_questions")
    terms = rows.select(F.explode(T.ascii_tokens(T.question_text())).alias("term"))
    top = terms.agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"), F.count("term").alias("total"))
    return (top.select(F.explode("top").alias("t"), "total").where(F.col("t.count") >= 0.0075 * F.col("total"))
            .select(F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("est_count")))


def approx_question_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    rows = question_rows(spark, tables_dir)
    n = F.size(T.ascii_tokens(T.question_text()))
    q = F.percentile_approx(n, [0.5, 0.9], accuracy)
    g = rows.groupBy("split", F.col("Y").alias("label")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("split", "label", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"))

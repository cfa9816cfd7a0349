"""Second-profile job: Unicode cleaning, alphabetical vocabulary and labels, Gaussian Naive Bayes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.operators import features as FT
from qualis.operators import gaussian as G
from qualis.operators import metrics as M
from qualis.operators.ranking import with_position
from qualis.plans.classify import all_label_pairs
from qualis.session import fresh_dir
from qualis.sources.tables import question_rows


@dataclass
class GaussianFit:
    labels: DataFrame
    model: DataFrame


def fit_gaussian(spark: SparkSession, tables_dir: str) -> GaussianFit:
    """Fit on the stored training rows; repeated ones count each."""
    docs = FT.load_documents(spark, tables_dir, "unicode", "file", split="train")
    labels = FT.alphabetical_label_index(question_rows(spark, tables_dir, "train").select("split", F.col("Y").alias("label")))
    return GaussianFit(labels, G.fit(docs, labels))


def validation_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per validation question with its tokens and number of stored copies."""
    return FT.load_documents(spark, tables_dir, "unicode", "file", split="valid", distinct=True)


def fit_gaussian_question_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the Gaussian model; validation questions are counted sparsely under the training vocabulary
    and written to ``out_dir/validation_counts`` (by default a new folder under the shared folder)."""
    fit = fit_gaussian(spark, tables_dir)
    out_dir = out_dir or fresh_dir(spark, "gaussian-fit")
    vocab = with_position(fit.model.select("term").distinct(), [F.asc("term")], "term_id").withColumn("term_id", F.col("term_id").cast("int"))
    counts = FT.document_terms(validation_questions(spark, tables_dir), vocab, capped=False)
    counts.select("Id", "term_id", "tf").write.mode("errorifexists").parquet(f"{out_dir}/validation_counts")
    return fit.model


def validation_predictions(spark: SparkSession, tables_dir: str, fit: GaussianFit) -> DataFrame:
    return G.score(validation_questions(spark, tables_dir), G.Scorer.of(fit.model))


def score_questions_gaussian(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = validation_predictions(spark, tables_dir, fit_gaussian(spark, tables_dir))
    return p.select("Id", "label", "prediction", "prediction_index")


def predict_with_saved_gaussian_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict all validation questions with the model saved in ``model_dir``, fitted and saved first if none is named.

    Predicting reads the saved model, the stop words and the questions only.
    """
    if model_dir is None:
        model_dir = fresh_dir(spark, "gaussian-model")
        G.Scorer.of(fit_gaussian(spark, tables_dir).model).save(model_dir)
    return G.score(validation_questions(spark, tables_dir), G.Scorer.load(spark, model_dir)).select(
        "Id", "label", "prediction", "prediction_index")


def _confusion(spark: SparkSession, tables_dir: str, fit: GaussianFit) -> DataFrame:
    """Labelled validation rows, repeats counted, by true and predicted class."""
    p = validation_predictions(spark, tables_dir, fit).where(F.col("label").isNotNull())
    return p.groupBy("label", "prediction").agg(F.sum("copies").alias("n"))


def gaussian_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.weighted_metrics(_confusion(spark, tables_dir, fit_gaussian(spark, tables_dir)), [], "label", "prediction")


def gaussian_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled validation rows (repeats counted) by true and predicted class under the Gaussian model."""
    fit = fit_gaussian(spark, tables_dir)
    return all_label_pairs(fit.labels, _confusion(spark, tables_dir, fit))

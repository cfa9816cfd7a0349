"""The multinomial classifier kept as tables: saved once, then loaded to predict without refitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.operators import features as FT
from qualis.operators import multinomial as NB
from qualis.plans import classify
from qualis.session import fresh_dir, materialize
from qualis.sources.tables import question_rows, stop_words


@dataclass
class SavedModel:
    models: NB.Models
    labels: DataFrame
    smoothing: float


def save_model(models: NB.Models, labels: DataFrame, smoothing: float, folder: str) -> None:
    """Write the full model to the new folders ``terms`` and ``classes`` of ``folder``."""
    full = F.col("model") == NB.FULL_MODEL
    models.terms.where(full).write.parquet(f"{folder}/terms")
    (models.classes.where(full).join(labels.select("label", "label_index"), "label_index")
     .withColumn("smoothing", F.lit(float(smoothing))).write.parquet(f"{folder}/classes"))


def load_model(spark: SparkSession, folder: str) -> SavedModel:
    classes = spark.read.parquet(f"{folder}/classes")
    one = classes.first()
    models = NB.Models(spark.read.parquet(f"{folder}/terms"), classes.drop("label", "smoothing"), classes.count(), one["V"])
    return SavedModel(models, classes.select("label", "label_index"), one["smoothing"])


def predict(rows: DataFrame, saved: SavedModel, stop: list[str] | DataFrame | None) -> DataFrame:
    """The class of every distinct question in ``rows`` (``Id, Title, Body, Y``).

    Returns ``Id, label, prediction, prediction_index, probability``; the
    probability is null where no class is possible.
    """
    docs = (FT.ascii_documents(rows.withColumn("split", F.lit("valid")), stop)
            .join(F.broadcast(saved.labels), "label", "left").withColumn("model", F.lit(NB.FULL_MODEL)))
    best = F.col("prediction_index")[0]
    probability = F.col("probabilities")[0][best]
    names = F.broadcast(saved.labels.select(F.col("label").alias("prediction"), F.col("label_index").alias("prediction_index")))
    return (NB.score_rows(docs, saved.models, [saved.smoothing], classify.KEYS)
            .select("Id", "label", best.alias("prediction_index"),
                    F.when(~F.isnan(probability), probability).alias("probability"))
            .join(names, "prediction_index", "left")
            .select("Id", "label", "prediction", "prediction_index", "probability"))


def save_tuned_model(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Tune smoothing on the training questions and save the model fitted on all of them."""
    fit = classify.fit_and_score(spark, tables_dir, valid=False)
    chosen = classify.fold_scores(fit).where("chosen").first()
    save_model(fit.models, fit.labels, chosen["smoothing"], folder)


def predict_with_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict all validation questions with the tuned model saved in ``model_dir``, fitted and saved first if none is named."""
    if model_dir is None:
        model_dir = fresh_dir(spark, "tuned-model")
        save_tuned_model(spark, tables_dir, model_dir)
    words = FT.word_list(stop_words(spark, tables_dir), lowercase=True)
    return predict(question_rows(spark, tables_dir, "valid"), load_model(spark, model_dir), words)


def class_counts(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys + (label, term, n)``: tokens of labelled questions by class; the null term counts the questions."""
    marked = F.concat("tokens", F.array(F.lit(None).cast("string")))
    return (docs.where(F.col("label").isNotNull()).select(*keys, "label", F.explode(marked).alias("term"))
            .groupBy(*keys, "label", "term").agg(F.count(F.lit(1)).alias("n")))


def model_from_counts(counts: DataFrame) -> tuple[DataFrame, NB.ModelSet]:
    """The label index and the model that ``(label, term, n)``, as ``class_counts`` gives it, stands for."""
    counts = materialize(counts)
    labels = FT.index_by_count(counts.where("term IS NULL").select("label", "n"))
    indexed = counts.join(F.broadcast(labels.select("label", "label_index")), "label").withColumn("fold", F.lit(0))
    terms = indexed.where("term IS NOT NULL")
    rows = indexed.where("term IS NULL").select("fold", "label_index", F.col("n").alias("n_c"))
    return labels, NB.ModelSet(terms, rows, NB.vocabulary_from_counts(terms, FT.MAX_VOCABULARY), FT.number_of_classes(labels), folds=1)

"""Questions as sparse vectors for MLlib, and a logistic regression on them."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.operators import features as FT
from qualis.operators import metrics as M
from qualis.operators.regression import fit_softmax, predicted


def with_vectors(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``features``: each document's counts of the vocabulary's terms, as a sparse vector.

    The vocabulary has at most ``MAX_VOCABULARY`` terms, which the vectorizer
    holds as a list; counting runs in the JVM.
    """
    terms = [r["term"] for r in vocab.orderBy("term_id").select("term").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features").transform(docs)


def classify_questions_logistic(spark: SparkSession, tables_dir: str, penalty: float = 0.05) -> DataFrame:
    """Train a softmax regression on training questions and report its loss and four metrics on validation questions.

    The loss is the mean negative log-likelihood plus ``penalty`` times the
    sum of all squared weights; intercepts are free.
    """
    docs = FT.load_documents(spark, tables_dir).where(F.col("label").isNotNull())
    labels = FT.frequency_label_index(docs)
    classes = FT.number_of_classes(labels)
    vocab = FT.frequency_vocabulary(docs)
    rows = with_vectors(docs, vocab)
    train = rows.where(F.col("split") == "train").join(F.broadcast(labels.drop("n")), "label").select("label_index", "features")
    weights, loss = fit_softmax(train, classes, vocab.count(), penalty)
    counts = predicted(rows.where(F.col("split") == "valid").select("label", "features"), weights)
    names = F.broadcast(labels.select(F.col("label").alias("prediction"), F.col("label_index").alias("pred")))
    confusion = (spark.createDataFrame(counts.map(lambda c: (*c[0], c[1])), "label string, pred int, n bigint")
                 .join(names, "pred").select("label", "prediction", "n"))
    return M.weighted_metrics(confusion, []).select(F.lit(loss).alias("loss"), "*")

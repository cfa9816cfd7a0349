"""The classifier on users' own question files, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.operators import features as FT
from qualis.plans import classify
from qualis.sources.csv_files import read_csv


def as_questions(rows: DataFrame, split: str, id_column: str, text_columns: list[str], label_column: str) -> DataFrame:
    """``rows`` under the names that the tokenizers expect; text parts after the first are joined by spaces."""
    rest = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in text_columns[1:]]
    return rows.select(F.lit(split).alias("split"), F.col(f"`{id_column}`").alias("Id"), F.col(f"`{text_columns[0]}`").alias("Title"),
                       F.concat_ws(" ", *rest).alias("Body"), F.col(f"`{label_column}`").alias("Y"))


def classify_files(spark: SparkSession, train_path: str, test_path: str, stop_words: DataFrame, id_column: str,
                   text_columns: list[str], label_column: str) -> DataFrame:
    """Train on the CSV files under ``train_path`` and predict those under ``test_path``.

    Only the columns with the id, the text parts in order and the class are
    named; the types of all others are found in the files, and text and class
    stay as written.  ``stop_words`` has a column ``word``.  Returns one row for
    each id of the second folder: all its columns but the text parts, and
    ``prediction``.
    """
    text = (*text_columns, label_column)
    train, test = (read_csv(spark, path, text=text) for path in (train_path, test_path))
    named = [as_questions(rows, split, id_column, text_columns, label_column) for rows, split in ((train, "train"), (test, "valid"))]
    words = FT.word_list(stop_words, lowercase=True)
    fit = classify.fit_documents(FT.ascii_documents(named[0].unionByName(named[1]), words), grid=[1.0], folds=1)
    predicted = classify.validation_predictions(fit, 0).select(F.col("Id").alias(id_column), "prediction")
    kept = [c for c in test.columns if c not in text_columns]
    return test.select(*[F.col(f"`{c}`") for c in kept]).dropDuplicates([id_column]).join(predicted, id_column).select(*kept, "prediction")

"""The stem of every distinct term of a table, for models that count stems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.functions.stemmer import stem_tokens
from qualis.session import materialize


def stem_table(docs: DataFrame) -> DataFrame:
    """``(term, stem)`` for every distinct token of ``docs``."""
    terms = docs.select(F.explode("tokens").alias("term")).distinct()
    return materialize(terms.select("term", stem_tokens(F.array("term"))[0].alias("stem")))

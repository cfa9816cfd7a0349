"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before it kept.  All but the last return the columns of ``docs``.

Columns besides those of documents may have any name and go along unchanged.
Null and empty texts are in no language, so the first stage drops them, unless
no document says its language; a null source is a source of its own; a null id
is the smallest; no documents give no batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.llm import language, mixing, packing, simhash, substrings, tokens
from qualis.llm.common import word_count
from qualis.llm.queries import tokenizer_file
from qualis.session import fresh_dir
from qualis.sources.tables import read_table


DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Hand all columns but those of documents to ``stage`` as one, so that none clashes with the stage's own."""

    @wraps(stage)
    def unclashed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, tables_dir)
        packed = docs.select(*[c for c in docs.columns if c in DOCUMENT], F.struct(*others).alias("_others"))
        return stage(spark, packed, tables_dir).select(
            *[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])

    return unclashed


@keeping_columns
def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in known languages, one or several, and note the main one in ``lang``.

    If no document says its language, none is known, and all are kept as they are.
    """
    model = language.LanguageModel.fit(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, radius=2)


@keeping_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go.

    A character cut in part goes as a whole.
    """
    cut = substrings.remove_repeats(docs, length=50, as_text=True)
    changed = F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return (cut.withColumn("text", changed).where((F.size("removed") == 0) | (word_count("text") > 0))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns))


@keeping_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of words; a document taken twice is there twice."""
    sized = docs.withColumn("size", word_count("text"))
    return (mixing.written_out(mixing.mix_sources(sized))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns))


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal all tokens into padded batches."""
    return packing.pack(tokens.total_tokens(docs, tokenizer_file()))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

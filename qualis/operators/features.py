"""Documents, vocabularies, label indexes and document-term counts.

Representation
--------------
A *document table* has ``split, Id, label, tokens`` (``array<string>``) and
either one row per stored question row, or (``distinct=True``) one row per
question with ``copies``, the number of stored rows it stands for.  Corpus
statistics count every stored row in both forms (weighting by ``copies``);
per-question outputs use the second form.

A *vocabulary* is a table ``(term_id, term, tf, df)`` that never passes
through the driver; a *label index* ``(label, label_index, n)`` is a small
table, numbered once and kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions import text as T
from qualis.operators.ranking import with_position
from qualis.session import materialize
from qualis.sources.tables import question_rows

MAX_VOCABULARY = 262_144
INLINE_WORDS = 100_000

# A seven-word inline stop list, the alternative to a stop-word file.
SEVEN_STOP_WORDS = ["the", "a", "be", "of", "and", "to", "why"]


def word_list(words: DataFrame, column: str = "word", lowercase: bool = False) -> list[str] | DataFrame:
    """The distinct stop words: a list for inlining, or a table ``(term)`` beyond ``INLINE_WORDS``."""
    col = F.lower(F.col(column)) if lowercase else F.col(column)
    distinct = words.select(col.alias("term")).where("term IS NOT NULL").distinct()
    rows = distinct.limit(INLINE_WORDS + 1).collect()
    return sorted(r[0] for r in rows) if len(rows) <= INLINE_WORDS else distinct


def without_words(docs: DataFrame, stop: list[str] | DataFrame | None) -> DataFrame:
    """``docs`` with the stop words removed from ``tokens``; order and repeats of the rest are kept.

    A stop-word table is joined with the tokens of each distinct document, so
    a list of any size gives the same result.
    """
    if not isinstance(stop, DataFrame):
        return docs.withColumn("tokens", T.drop_words(F.col("tokens"), stop)) if stop else docs
    kept = (docs.select("tokens").distinct().select("tokens", F.posexplode("tokens").alias("at", "term"))
            .join(stop, "term", "left_anti").groupBy("tokens")
            .agg(F.array_sort(F.collect_list(F.struct("at", "term"))).alias("_kept")))
    tokens = F.coalesce(F.col("_kept.term"), F.array().cast("array<string>"))
    return docs.join(kept, "tokens", "left").withColumn("tokens", tokens).select(docs.columns)


def ascii_documents(rows: DataFrame, stop: list[str] | DataFrame | None, stem: bool = False) -> DataFrame:
    """First-profile tokens per stored row: ``split, Id, label, tokens``.

    ``stop`` must already be lowercased (matching ignores case); ``None`` keeps
    every token.  With ``stem`` each remaining token is replaced by its stem.
    ``copies``, ``year`` and ``tags`` are kept if ``rows`` has them.
    """
    tokens = T.ascii_tokens(T.question_text())
    extra = [c for c in ("copies", "year", "tags") if c in rows.columns]
    out = without_words(rows.select("split", "Id", F.col("Y").alias("label"), tokens.alias("tokens"), *extra), stop)
    if stem:
        from qualis.functions.stemmer import stem_tokens
        out = out.withColumn("tokens", stem_tokens(F.col("tokens")))
    return out


def unicode_documents(rows: DataFrame, stop: list[str] | DataFrame | None, min_chars: int = 2) -> DataFrame:
    """Second-profile tokens per stored row: Unicode words, exact stop words, ``min_chars``+."""
    tokens = T.unicode_tokens(T.question_text())
    if min_chars > 1:
        tokens = T.long_tokens(tokens, min_chars)
    extra = ["copies"] if "copies" in rows.columns else []
    return without_words(rows.select("split", "Id", F.col("Y").alias("label"), tokens.alias("tokens"), *extra), stop)


def load_documents(spark: SparkSession, tables_dir: str, profile: str = "ascii",
                   stop: str = "file", stem: bool = False, split: str | None = None,
                   distinct: bool = False) -> DataFrame:
    """Document table of a table folder.

    ``stop`` is ``'file'`` (the stop_words table), ``'seven'`` (the seven-word
    inline list) or ``'none'``.  With ``distinct`` there is one row per
    question and a ``copies`` column instead of one row per stored row.
    """
    from qualis.sources.tables import distinct_question_rows, stop_words
    rows = distinct_question_rows(spark, tables_dir, split, spread_scan=True) if distinct else question_rows(spark, tables_dir, split)
    if profile == "ascii":
        words = None
        if stop == "file":
            words = word_list(stop_words(spark, tables_dir), lowercase=True)
        elif stop == "seven":
            words = SEVEN_STOP_WORDS
        return ascii_documents(rows, words, stem=stem)
    words = word_list(stop_words(spark, tables_dir)) if stop == "file" else None
    return unicode_documents(rows, words)


def copies_of(docs: DataFrame) -> Column:
    """Stored rows a document row stands for: its ``copies``, or 1 for stored rows."""
    return F.col("copies") if "copies" in docs.columns else F.lit(1)


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``(term, tf, df)`` over the labelled training rows of ``docs`` (stored rows, repeats counted).

    Each row is read once: every token adds to ``tf`` and every distinct one
    to ``df``.  The partial step collapses frequent terms before the
    shuffle.
    """
    train = docs.where((F.col("split") == "train") & F.col("label").isNotNull())
    once = F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d")))
    every = F.transform("tokens", lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d")))
    entries = train.select(F.explode(F.concat(every, once)).alias("e"), copies_of(docs).alias("w"))
    return entries.groupBy("e.term").agg(F.sum(F.col("e.o") * F.col("w")).cast("bigint").alias("tf"),
                                         F.sum(F.col("e.d") * F.col("w")).cast("bigint").alias("df"))


def frequency_vocabulary(docs: DataFrame, cap: int = MAX_VOCABULARY) -> DataFrame:
    """Terms numbered by descending ``tf``, ties by term, first ``cap`` kept."""
    ranked = with_position(term_frequencies(docs), [F.desc("tf"), F.asc("term")], "term_id")
    return materialize(ranked.where(F.col("term_id") < cap)
                       .select(F.col("term_id").cast("int"), "term", "tf", "df"))


def alphabetical_vocabulary(docs: DataFrame) -> DataFrame:
    """All training terms numbered in ascending code-point order, no cap."""
    ranked = with_position(term_frequencies(docs), [F.asc("term")], "term_id")
    return materialize(ranked.select(F.col("term_id").cast("int"), "term", "tf", "df"))


def label_counts(docs: DataFrame) -> DataFrame:
    return (docs.where((F.col("split") == "train") & F.col("label").isNotNull())
            .groupBy("label").agg(F.sum(copies_of(docs)).cast("bigint").alias("n")))


def _index_labels(counts: DataFrame, order: list[Column]) -> DataFrame:
    """Number the labels in ``order``; any number of them."""
    ranked = with_position(counts, order, "label_index")
    return materialize(ranked.select("label", F.col("label_index").cast("int"), "n"))


def frequency_label_index(docs: DataFrame) -> DataFrame:
    """Labels by training count descending, ties alphabetical: ``(label, label_index, n)``."""
    return index_by_count(label_counts(docs))


def index_by_count(counts: DataFrame) -> DataFrame:
    """``frequency_label_index`` from ``(label, n)``."""
    return _index_labels(counts, [F.desc("n"), F.asc("label")])


def alphabetical_label_index(docs: DataFrame) -> DataFrame:
    """Labels in ascending code-point order: ``(label, label_index, n)``."""
    return _index_labels(label_counts(docs), [F.asc("label")])


def number_of_classes(labels: DataFrame) -> int:
    """The size of a label index to learn from, which must not be empty."""
    n = labels.count()
    if not n:
        raise ValueError("there are no labelled training questions to learn from")
    return n


def term_entries(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept + [term, n]``: each document's distinct terms with their counts, taken where the text is read.

    One more row without a term, and ``n`` 0, keeps documents that have none.
    """
    last = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).alias("n")))
    return docs.select(*kept, F.inline(F.concat(T.term_counts(F.col("tokens")), last)))


def document_terms(docs: DataFrame, vocab: DataFrame, capped: bool = True) -> DataFrame:
    """``(split, Id, term_id, term, tf)``: in-vocabulary term counts per question.

    ``docs`` has one row per question, which is counted by itself; the
    (capped) vocabulary is broadcast, so nothing is shuffled.
    """
    v = vocab.select("term", "term_id")
    return (term_entries(docs, "split", "Id").join(F.broadcast(v) if capped else v, "term")
            .select("split", "Id", "term_id", "term", F.col("n").alias("tf")))


def gathered_terms(docs: DataFrame, vocab: DataFrame, capped: bool = True) -> DataFrame:
    """``(split, Id, label, pairs)``: each question's vocabulary terms as ``(term_id, tf)``, ascending.

    ``docs`` has one row per question; one without vocabulary terms has no
    pairs.  The (capped) vocabulary is broadcast, which leaves the terms of a
    question together, so they are gathered as they pass: nothing is shuffled,
    sorted or held beyond a batch.  Otherwise term numbers and counts are
    grouped by question.
    """
    v = vocab.select("term", "term_id")
    known = (term_entries(docs, "split", "Id", "label").join(F.broadcast(v) if capped else v, "term", "left")
             .where("term_id IS NOT NULL OR term IS NULL"))
    if capped:
        last = F.col("term").isNull()
        question = [F.when(last, F.col(c)).alias(c) for c in ("split", "Id", "label")]
        kinds = ", ".join(f"{c} {kind}" for c, kind in docs.select("split", "Id", "label").dtypes)
        return known.select(*question, last.alias("last"), "term_id", F.col("n").alias("tf")).mapInArrow(
            _gather, f"{kinds}, pairs array<struct<term_id: int, tf: int>>")
    pair = F.when(F.col("term_id").isNotNull(), F.struct("term_id", F.col("n").alias("tf")))
    return known.select("split", "Id", "label", pair.alias("pair")).groupBy("split", "Id", "label").agg(
        F.array_sort(F.collect_list("pair")).alias("pairs"))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each question, from a row for each of its terms and a last one that holds the question's own columns."""
    begun: list[pa.RecordBatch] = []  # of the question that goes on in the next batch
    for batch in batches:
        ends = np.flatnonzero(batch["last"].to_numpy(zero_copy_only=False))
        if not len(ends):
            begun.append(batch)
            continue
        cut = int(ends[-1]) + 1
        rows = pa.concat_batches([*begun, batch.slice(0, cut)])
        begun = [batch.slice(cut)]
        last = rows["last"].to_numpy(zero_copy_only=False)
        terms, questions = rows.filter(pa.array(~last)), rows.filter(rows["last"])
        question = (np.cumsum(last) - last)[~last]
        pairs = pa.StructArray.from_arrays([terms["term_id"], terms["tf"]], ["term_id", "tf"])
        ordered = pairs.take(pa.array(np.lexsort((terms["term_id"].to_numpy(), question))))
        offsets = np.searchsorted(question, np.arange(len(questions) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*(questions[c] for c in ("split", "Id", "label")), pa.ListArray.from_arrays(pa.array(offsets), ordered)],
                                         names=["split", "Id", "label", "pairs"])


def question_features(docs: DataFrame, vocab: DataFrame, labels: DataFrame, capped: bool = True) -> DataFrame:
    """One row per question: ``split, Id, label_index, term_ids, counts``, the last two ordered by term id."""
    lab = F.broadcast(labels.select("label", "label_index"))
    return gathered_terms(docs, vocab, capped).join(lab, "label", "left").select(
        "split", "Id", F.col("label_index").cast("int"), F.col("pairs.term_id").alias("term_ids"), F.col("pairs.tf").alias("counts"))

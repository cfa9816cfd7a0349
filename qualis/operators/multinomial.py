"""Multinomial Naive Bayes as tables, with every cross-validation model at once.

Notation: ``n_c`` labelled rows of class ``c``, ``N`` all of them, ``K``
classes, ``V`` vocabulary terms, ``T_ct`` the count of term ``t`` in class
``c``, ``T_c`` its sum over terms, ``a`` smoothing.

    log_prior(c)   = ln((n_c + a) / (N + K a))
    log_theta(c,t) = ln((T_ct + a) / (T_c + V a))
    score(c)       = log_prior(c) + sum_t x_t log_theta(c,t)

``ln 0`` is ``-inf`` (Spark's ``ln`` would return null and ``sum`` would then
silently skip it).

Sharing work
------------
Training counts are taken once per ``(fold, label, term)``.  The model for
fold ``f`` is the sum over the other folds and the final model the sum over
all, so one aggregation yields every model.  Smoothing only enters at scoring,
where a document's score splits into

    score(c) = log_prior(c) + sum_t x_t ln(T_ct + a) - (sum_t x_t) ln(T_c + V a)

so each grid value costs a few extra sums in the same pass instead of a refit.

Many classes
------------
Those sums are one expression for each class and grid value.  Beyond
``SUMMED_CLASSES`` classes a task adds up its questions as matrices, from the
counts above 0 only: a term absent from a class adds ``x_t ln a`` to it, which
needs no entry.  Each task holds the counts itself, so questions are read
where they lie; counts too large for that travel with each term instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.functions.hashing import fold_of
from qualis.operators.features import term_entries
from qualis.session import materialize

FULL_MODEL = -1
BROADCAST_BYTES = 512 << 20
SUMMED_CLASSES = 16
MATRIX_CELLS = 1 << 22
GRID = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
NEG_INF = float("-inf")


def safe_ln(x: Column) -> Column:
    return F.when(x > 0, F.log(x)).when(x == 0, F.lit(NEG_INF))


def labelled_training(docs: DataFrame, labels: DataFrame, folds: int = 3) -> DataFrame:
    """Labelled training rows with ``label_index`` and hash ``fold``."""
    lab = F.broadcast(labels.select("label", "label_index"))
    return (docs.where((F.col("split") == "train") & F.col("label").isNotNull())
            .join(lab, "label")
            .withColumn("fold", fold_of(F.col("Id"), folds) if folds > 1 else F.lit(0)))


def fold_class_term_counts(train: DataFrame) -> DataFrame:
    """``(fold, label_index, term, n)``: token counts of every term, repeats counted.

    Partial aggregation combines each term within a partition before the
    shuffle, so a very frequent term costs one row per partition.
    """
    toks = train.select("fold", "label_index", F.explode("tokens").alias("term"))
    return toks.groupBy("fold", "label_index", "term").agg(F.count(F.lit(1)).alias("n"))


def shared_term_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(term, n, labels, counts)`` of questions that count in full under each of their ``tags``.

    ``n`` counts a term once for each time it stands in a question, ``counts``
    does so under each of the ``labels`` (their indexes) that it stands with.
    Every task adds up its own questions, so a term comes in several rows, whose
    numbers are to be summed.
    """
    names = pa.array([r["label"] for r in labels.orderBy("label_index").select("label").toLocalIterator()], pa.string())
    width = len(names) + 1  # the last place counts a term whatever the tags

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        cells, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return cells, np.bincount(at, np.concatenate([n for _, n in parts]), len(cells)).astype(np.int64)

    def rows(terms: dict[str, int], cells: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        whole = cells % width == width - 1
        ends = np.flatnonzero(whole)
        offsets = pa.array(np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(list(terms), pa.string()), pa.array(n[whole]),
             pa.ListArray.from_arrays(offsets, pa.array((cells[~whole] % width).astype(np.int32))),
             pa.ListArray.from_arrays(offsets, pa.array(n[~whole]))], names=["term", "n", "labels", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms: dict[str, int] = {}
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            length, tags = (pc.list_value_length(batch[c]).to_numpy() for c in ("tokens", "tags"))
            for start, stop in _stretches(length * (tags + 1), MATRIX_CELLS):
                part = batch.slice(start, stop - start)
                words = part["tokens"].flatten().dictionary_encode()
                numbers = np.array([terms.setdefault(t, len(terms)) for t in words.dictionary.to_pylist()], np.int64)
                term = numbers[words.indices.to_numpy()] * width
                size, label = length[start:stop], pc.index_in(part["tags"].flatten(), names).to_numpy()
                asked = np.repeat(np.arange(len(part)), tags[start:stop])
                under = term[_runs((np.cumsum(size) - size)[asked], size[asked])] + np.repeat(label, size[asked])
                parts.append(np.unique(np.concatenate([term + width - 1, under]), return_counts=True))
                if sum(len(c) for c, _ in parts) > MATRIX_CELLS:
                    parts = [merged(parts)]
                    if 2 * len(parts[0][0]) > MATRIX_CELLS:
                        yield rows(terms, *parts[0])
                        terms, parts = {}, []
        if parts:
            yield rows(terms, *merged(parts))

    return docs.select("tokens", "tags").mapInArrow(count, "term string, n bigint, labels array<int>, counts array<bigint>")


def _stretches(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows of the given ``sizes`` into stretches that exceed ``limit`` by less than one row."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return pairwise([0, *cuts.tolist(), len(sizes)])


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run, one run after the other."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def vocabulary_from_counts(counts: DataFrame, cap: int) -> DataFrame:
    """``(term_id, term, tf)``: terms by total count descending, ties by term, first ``cap``."""
    from qualis.operators.ranking import with_position
    tf = counts.groupBy("term").agg(F.sum("n").alias("tf"))
    ranked = with_position(tf, [F.desc("tf"), F.asc("term")], "term_id")
    return materialize(ranked.where(F.col("term_id") < cap).select(F.col("term_id").cast("int"), "term", "tf"))


def _targets(folds: int) -> Column:
    """Models a training row of fold ``fold`` contributes to: the full one and every other fold's."""
    ids = F.array(*[F.lit(i) for i in [FULL_MODEL] + list(range(folds))])
    return F.filter(ids, lambda m: m != F.col("fold"))


def class_rows(train: DataFrame) -> DataFrame:
    """``(fold, label_index, n_c)``: training rows by fold and class, repeats counted."""
    return train.groupBy("fold", "label_index").agg(F.count(F.lit(1)).alias("n_c"))


class Models:
    """Count tables that questions are scored with.

    ``terms``: ``(model, term, T array<bigint>[K])`` for every vocabulary term
    of every model (zeros included); ``classes``: ``(model, label_index, n_c,
    T_c, V)``.
    """

    def __init__(self, terms: DataFrame, classes: DataFrame, num_classes: int, num_terms: int):
        self.terms, self.classes, self.K = terms, classes, num_classes
        self.num_terms = num_terms

    def log_counts(self, grid: list[float]) -> DataFrame:
        """``(model, term, L array[G * K])``: ``ln(T_ct + a)``, taken once for each term, not for each token.

        Broadcast where it fits in ``BROADCAST_BYTES``.
        """
        logs = F.array(*[safe_ln(F.col("T")[c] + a) for a in grid for c in range(self.K)])
        table = self.terms.select("model", "term", logs.alias("L"))
        return F.broadcast(table) if self.num_terms * (8 * len(grid) * self.K + 64) <= BROADCAST_BYTES else table

    def for_surface_terms(self, stems: DataFrame) -> Models:
        """The same models for unstemmed text: every ``term`` of ``stems`` has the counts of its ``stem``."""
        terms = materialize(stems.join(self.terms.withColumnRenamed("term", "stem"), "stem").select("model", "term", "T"))
        return Models(terms, self.classes, self.K, terms.count())

    def constants(self, grid: list[float]) -> DataFrame:
        """``(model, lp array[G][K], lz array[G][K])``: log priors and ``ln(T_c + V a)``."""
        K = self.K
        c = self.classes
        N = F.sum("n_c").over(Window.partitionBy("model"))  # K rows per model
        per = c.withColumn("n_all", N)
        lp = [safe_ln(F.col("n_c") + a) - safe_ln(F.col("n_all") + K * a) for a in grid]
        lz = [safe_ln(F.col("T_c") + F.col("V") * a) for a in grid]
        per = per.select("model", "label_index", F.array(*lp).alias("lp"), F.array(*lz).alias("lz"))
        by = per.groupBy("model").agg(F.array_sort(F.collect_list(F.struct("label_index", "lp", "lz"))).alias("cls"))
        # cls holds K entries, so regrouping it per grid value stays per-row work.
        return by.select(
            "model",
            F.array(*[F.transform("cls", _pick("lp", g)) for g in range(len(grid))]).alias("lp"),
            F.array(*[F.transform("cls", _pick("lz", g)) for g in range(len(grid))]).alias("lz"))


class ModelSet(Models):
    """The full model and each fold model, from ``counts`` per fold, class and term and the ``rows`` per fold and class.

    Sizes are bounded by ``(folds + 1) * V`` terms and ``(folds + 1) * K``
    classes, and ``V`` is capped.
    """

    def __init__(self, counts: DataFrame, rows: DataFrame, vocab: DataFrame, num_classes: int,
                 folds: int = 3):
        self.K = num_classes
        self.folds = folds
        ids = [FULL_MODEL] + (list(range(folds)) if folds > 1 else [])
        in_vocab = counts.join(F.broadcast(vocab.select("term")), "term")
        if folds > 1:
            in_vocab = in_vocab.withColumn("model", F.explode(_targets(folds)))
        else:
            in_vocab = in_vocab.withColumn("model", F.lit(FULL_MODEL))
        arrays = class_arrays(in_vocab, self.K)
        every = vocab.select("term", F.explode(F.array(*[F.lit(m) for m in ids])).alias("model"))
        zeros = F.array_repeat(F.lit(0).cast("bigint"), self.K)
        self.terms = materialize(every.join(arrays, ["model", "term"], "left")
                                 .select("model", "term", F.coalesce("T", zeros).alias("T")))
        # Vocabulary size as a one-row table, joined where needed instead of fetched.
        self.size = vocab.agg(F.count(F.lit(1)).alias("V"))
        if folds > 1:
            rows = rows.withColumn("model", F.explode(_targets(folds)))
        else:
            rows = rows.withColumn("model", F.lit(FULL_MODEL))
        n_c = rows.groupBy("model", "label_index").agg(F.sum("n_c").alias("n_c"))
        classes_all = F.explode(F.sequence(F.lit(0), F.lit(self.K - 1)))
        shell = (vocab.sparkSession.range(1)
                 .select(F.explode(F.array(*[F.lit(m) for m in ids])).alias("model"))
                 .select("model", classes_all.alias("label_index")))
        tok = (self.terms.select("model", F.posexplode("T").alias("label_index", "t"))
               .groupBy("model", "label_index").agg(F.sum("t").alias("T_c")))
        classes = (shell.join(tok, ["model", "label_index"], "left").join(n_c, ["model", "label_index"], "left")
                   .select("model", "label_index", F.coalesce("n_c", F.lit(0)).cast("bigint").alias("n_c"),
                           F.coalesce("T_c", F.lit(0)).cast("bigint").alias("T_c"),
                           F.lit(None).cast("bigint").alias("V")))
        # (folds + 1) * K rows, K checked when the labels were indexed: kept as a local table
        # together with the vocabulary size, so every later use is a broadcast of a few rows.
        V = self.size.first()["V"]
        self.num_terms = V * len(ids)
        local = [r.asDict() | {"V": V} for r in classes.collect()]
        self.classes = vocab.sparkSession.createDataFrame(
            local, "model int, label_index int, n_c bigint, T_c bigint, V bigint")


def class_arrays(counts: DataFrame, num_classes: int) -> DataFrame:
    """``(model, term, T array<bigint>[K])`` from ``(model, term, label_index, n)``, zeros included."""
    if num_classes <= SUMMED_CLASSES:
        return counts.groupBy("model", "term").agg(
            F.array(*[F.sum(F.when(F.col("label_index") == k, F.col("n")).otherwise(0)).cast("bigint")
                      for k in range(num_classes)]).alias("T"))
    held = (counts.groupBy("model", "term", "label_index").agg(F.sum("n").cast("bigint").alias("n")).groupBy("model", "term")
            .agg(F.map_from_entries(F.collect_list(F.struct("label_index", "n"))).alias("held")))
    classes = F.sequence(F.lit(0), F.lit(num_classes - 1))
    return held.select("model", "term", F.transform(classes, lambda k: F.coalesce(F.try_element_at("held", k), F.lit(0).cast("bigint"))).alias("T"))


def _pick(field: str, g: int):
    return lambda e: e[field][g]


def score_rows(rows: DataFrame, models: Models, grid: list[float], keys: list[str]) -> DataFrame:
    """Score stored rows ``keys + [model, tokens]`` under their model for every grid value.

    One row per distinct ``keys + [model]`` with ``copies`` (stored rows),
    ``scores`` (``array[G][K]``), ``probabilities`` and ``prediction_index``
    (``array[G]``, lowest class index on ties).

    Each row's tokens are exploded together with one null marker; the marker
    counts the copies of a question, so sums over copies are divided back to
    one question's value while the shuffle carries one partial row per
    question and partition.
    """
    if models.K > SUMMED_CLASSES:
        return _with_predictions(_matrix_scores(rows, models, grid, keys), keys)
    K = models.K
    marker = F.array(F.lit(None).cast("string"))
    toks = rows.select(*keys, "model", F.explode(F.concat("tokens", marker)).alias("term"))
    joined = toks.join(models.log_counts(grid), ["model", "term"], "left")
    sums = [F.sum(F.col("L")[i]) for i in range(len(grid) * K)]
    agg = joined.groupBy(*keys, "model").agg(
        F.count_if(F.col("term").isNull()).alias("copies"),
        F.count("L").alias("n_terms"),
        F.array(*[s.cast("double") for s in sums]).alias("S"))
    consts = F.broadcast(models.constants(grid))
    G = len(grid)

    def score(g: int, c: int) -> Column:
        s = F.col("S")[g * K + c] / F.col("copies")
        x = F.col("n_terms") / F.col("copies")
        # A class without any count has ln 0 on both sides of the difference; it stays impossible.
        body = F.when(s == NEG_INF, s).when(x > 0, s - x * F.col("lz")[g][c]).otherwise(F.lit(0.0))
        return F.col("lp")[g][c] + body

    scored = agg.join(consts, "model").select(
        *keys, "model", "copies",
        F.array(*[F.array(*[score(g, c) for c in range(K)]) for g in range(G)]).alias("scores"))
    return _with_predictions(scored, keys)


def _with_predictions(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.select(
        *keys, "model", "copies", "scores",
        softmax(F.col("scores")).alias("probabilities"),
        F.transform("scores", argmax).alias("prediction_index"))


def _matrix_scores(rows: DataFrame, models: Models, grid: list[float], keys: list[str]) -> DataFrame:
    """``keys + [model, copies, scores array[G][K]]`` for any number of classes."""
    constants = {r["model"]: (np.array(r["lp"]), np.array(r["lz"])) for r in models.constants(grid).collect()}
    held = F.filter(F.sequence(F.lit(0), F.lit(models.K - 1)), lambda k: F.get("T", k) > 0)
    table = models.terms.select("model", "term", held.alias("at"), F.filter("T", lambda t: t > 0).alias("T"))
    size = table.agg(F.sum(12 * F.size("at") + 64)).first()[0] or 0
    row = F.struct(*keys).alias("row")
    if size <= BROADCAST_BYTES // 4:  # every task of an executor has its own
        scored = _scores_from_held_counts(rows.select(row, "model", "tokens"), table, constants, grid, models.K)
    else:
        scored = _scores_from_joined_counts(rows.select(row, "model", "tokens"), table, constants, grid, models.K, size <= BROADCAST_BYTES)
    return (scored.groupBy("row", "model").agg(F.count(F.lit(1)).alias("copies"), F.first("scores").alias("scores"))
            .select("row.*", "model", "copies", "scores"))


def _scores_from_held_counts(rows: DataFrame, table: DataFrame, constants: dict, grid: list[float], K: int) -> DataFrame:
    """``(row, model, scores)`` where each task looks up the terms of its questions in its own copy of ``table``."""
    counts = table.toArrow()
    sent = rows.sparkSession.sparkContext.broadcast({m: counts.filter(pc.field("model") == m) for m in constants})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {}
        for m, held in sent.value.items():
            term, at, T = (held[c].combine_chunks() for c in ("term", "at", "T"))
            sizes, T = pc.list_value_length(at).to_numpy(), T.flatten().to_numpy()
            models[m] = term, np.cumsum(sizes) - sizes, sizes, at.flatten().to_numpy(), [_log_gain(T, a) for a in grid]
        for batch in batches:
            for m in batch["model"].unique().to_pylist():
                terms, starts, sizes, at, gains = models[m]
                part = batch.filter(pc.equal(batch["model"], m))
                term = pc.fill_null(pc.index_in(part["tokens"].flatten(), terms), -1).to_numpy()
                question = np.repeat(np.arange(len(part)), pc.list_value_length(part["tokens"]).to_numpy())[term >= 0]
                term = term[term >= 0]
                work = np.bincount(question, sizes[term], len(part)).astype(np.int64) + K * len(grid)
                for start, stop in _stretches(work, MATRIX_CELLS):
                    first, last = np.searchsorted(question, [start, stop])
                    asked, found = question[first:last] - start, term[first:last]
                    places = _runs(starts[found], sizes[found])
                    total = np.bincount(asked, minlength=stop - start)
                    scores = _class_scores(np.repeat(asked * K, sizes[found]) + at[places], None, [g[places] for g in gains], total,
                                           *(np.broadcast_to(c, (stop - start, *c.shape)) for c in constants[m]), grid)
                    yield _score_batch(part["row"].slice(start, stop - start), part["model"].slice(start, stop - start), scores)

    return rows.mapInArrow(score, _score_schema(rows))


def _scores_from_joined_counts(rows: DataFrame, table: DataFrame, constants: dict, grid: list[float], K: int, fits: bool) -> DataFrame:
    """``(row, model, scores)`` where each term of a question brings its counts along.

    The rows of a question's terms stay together, its row without a term coming
    last, so a task can add them up as they pass.
    """
    entries = term_entries(rows.withColumn("number", F.monotonically_increasing_id()), "number", "row", "model")
    if fits:
        joined = entries.join(F.broadcast(table), ["model", "term"], "left")
    else:
        joined = entries.join(table, ["model", "term"], "left").repartition("number").sortWithinPartitions("number", F.col("term").asc_nulls_last())
    last = F.col("term").isNull()
    slim = joined.select(F.when(last, F.col("row")).alias("row"), "model", last.alias("last"), "n", "at", "T")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            ends = np.flatnonzero(batch["last"].to_numpy(zero_copy_only=False))
            if not len(ends):
                waiting.append(batch)
                continue
            cut = int(ends[-1]) + 1
            whole = pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks()
            waiting = [batch.slice(cut)] if cut < len(batch) else []
            ends = np.flatnonzero(whole["last"].to_numpy()) + 1
            step = max(1, MATRIX_CELLS // (K * len(grid)))
            for at in range(0, len(ends), step):
                start = int(ends[at - 1]) if at else 0
                yield scored(whole.slice(start, int(ends[min(at + step, len(ends)) - 1]) - start))

    def scored(part: pa.Table) -> pa.RecordBatch:
        last = part["last"].to_numpy()
        question = np.cumsum(last) - last
        known = part["at"].is_valid().to_numpy() & ~last
        entry = part.filter(pa.array(known))
        sizes = entry["at"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        times = entry["n"].to_numpy()
        total = np.bincount(question[known], times, minlength=last.sum())
        cell = np.repeat(question[known] * K, sizes) + entry["at"].combine_chunks().flatten().to_numpy()
        counts, weight = entry["T"].combine_chunks().flatten().to_numpy(), np.repeat(times, sizes)
        model = part["model"].to_numpy()[last]
        prior, scale = (np.stack([constants[m][i] for m in model]) for i in (0, 1))
        scores = _class_scores(cell, weight, [weight * _log_gain(counts, a) for a in grid], total, prior, scale, grid)
        return _score_batch(part["row"].combine_chunks().filter(pa.array(last)), pa.array(model, pa.int32()), scores)

    return slim.mapInArrow(add, _score_schema(rows))


def _log_gain(counts: np.ndarray, a: float) -> np.ndarray:
    """What a term that a class has adds to its score, beyond one that it lacks (``ln a``, or 0 without smoothing)."""
    return np.log(counts + a) - (np.log(a) if a else 0.0)


def _class_scores(cell: np.ndarray, weight: np.ndarray | None, gains: list[np.ndarray], total: np.ndarray, prior: np.ndarray,
                  scale: np.ndarray, grid: list[float]) -> np.ndarray:
    """``scores[question, grid value, class]`` from the ``gains`` of each ``cell``, numbered by question and class.

    ``weight`` tells how often a cell's term occurs (``None``: once), ``total``
    the vocabulary terms of each question.
    """
    K, total = prior.shape[-1], total[:, None]

    def sums(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(cell, values, minlength=len(total) * K).reshape(-1, K)

    scores = np.empty((len(total), len(grid), K))
    for g, a in enumerate(grid):
        body = sums(gains[g]) + total * (np.log(a) if a else 0.0) - np.where(total > 0, total * scale[:, g], 0)
        impossible = sums(weight) < total if not a else False  # a term that the class never had
        scores[:, g] = prior[:, g] + np.where(impossible, NEG_INF, body)
    return scores


def _score_schema(rows: DataFrame) -> str:
    return f"row {dict(rows.dtypes)['row']}, model int, scores array<array<double>>"


def _score_batch(row: pa.Array, model: pa.Array, scores: np.ndarray) -> pa.RecordBatch:
    n, G, K = scores.shape
    offsets = [pa.array(np.arange(n + 1, dtype=np.int32) * size) for n, size in ((n * G, K), (n, G))]
    nested = pa.ListArray.from_arrays(offsets[1], pa.ListArray.from_arrays(offsets[0], pa.array(scores.ravel())))
    return pa.RecordBatch.from_arrays([row, model, nested], names=["row", "model", "scores"])


def argmax(scores: Column) -> Column:
    """Index of the highest score, lowest index on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def softmax(scores: Column) -> Column:
    """Softmax of each inner array of ``array<array<double>>``.

    Lambdas refer only to their own arguments so that the maxima and sums are
    computed once per array, not once per element.
    """
    top = F.transform(scores, lambda s: F.array_max(s))
    ex = F.zip_with(scores, top, lambda s, m: F.transform(s, lambda x: F.exp(x - m)))
    z = F.transform(ex, lambda e: F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x))
    return F.zip_with(ex, z, lambda e, t: F.transform(e, lambda x: x / t))


def log_theta_table(models: Models, labels: DataFrame, a: float = 1.0, model: int = FULL_MODEL) -> DataFrame:
    """``(label, label_index, term, count, log_prior, log_theta)`` for one model."""
    K = models.K
    t = models.terms.where(F.col("model") == model).select("term", F.posexplode("T").alias("label_index", "count"))
    c = models.classes.where(F.col("model") == model)
    c = c.withColumn("n_all", F.sum("n_c").over(Window.partitionBy("model")))
    c = c.select("label_index", (safe_ln(F.col("n_c") + a) - safe_ln(F.col("n_all") + K * a)).alias("log_prior"),
                 safe_ln(F.col("T_c") + F.col("V") * a).alias("lz"))
    lab = labels.select("label", "label_index")
    return (t.join(F.broadcast(c), "label_index").join(F.broadcast(lab), "label_index")
            .select("label", F.col("label_index").cast("int"), "term", F.col("count").cast("bigint"),
                    "log_prior", (safe_ln(F.col("count") + a) - F.col("lz")).alias("log_theta")))

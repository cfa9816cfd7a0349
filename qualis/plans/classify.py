"""The multinomial question classifier, tuned and untuned, and its reports.

Job outline (first profile):

1. tokens per stored row (Title + ' ' + Body, lowercase ASCII runs, stop words
   removed ignoring case);
2. label index by training frequency;
3. one counting pass: ``(fold, label, term)`` token counts over labelled
   training rows, from which the vocabulary (top 262,144 by count, ties by
   term) and every fold model and the full model are derived;
4. one scoring pass over training rows (under their fold's model) and
   validation rows (under the full model) for the whole smoothing grid;
5. fold metrics choose the smoothing; validation metrics at that smoothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualis.operators import features as FT
from qualis.operators import metrics as M
from qualis.operators import multinomial as NB
from qualis.operators.stems import stem_table
from qualis.plans.stagelog import StageLog
from qualis.session import fresh_dir, materialize
from qualis.sources.tables import question_rows

KEYS = ["split", "Id", "label", "label_index"]


@dataclass
class Fitted:
    docs: DataFrame
    labels: DataFrame
    vocab: DataFrame
    models: NB.ModelSet
    grid: list
    scored: DataFrame | None


def fit_and_score(spark: SparkSession, tables_dir: str, stop: str = "file", stem: bool = False,
                  grid: list | None = None, folds: int = 3, log: StageLog | None = None,
                  random_fold_seed: int | None = None, valid: bool = True) -> Fitted:
    """Fit every model of the grid search and score all rows in one pass.

    Without ``valid`` only the training table is read, and only the folds are
    scored, if there are any.

    ``folds = 1`` skips cross-validation: only the full model is fitted and
    only validation rows are scored.  ``random_fold_seed`` draws folds at
    random (``rand(seed)``) instead of by id hash; the training rows are then
    materialized once so counting and scoring see the same draw.

    With ``stem`` the model's terms are stems, while ``docs`` keeps the tokens:
    each distinct token is stemmed once and found through a table.
    """
    log = log or StageLog()
    with log.stage("load_data"):
        docs = FT.load_documents(spark, tables_dir, "ascii", stop, split=None if valid else "train")
    return fit_documents(docs, stem, grid, folds, log, random_fold_seed, valid)


def fit_documents(docs: DataFrame, stem: bool = False, grid: list | None = None, folds: int = 3, log: StageLog | None = None,
                  random_fold_seed: int | None = None, valid: bool = True) -> Fitted:
    """``fit_and_score`` for any document table: ``split, Id, label, tokens``."""
    grid = list(NB.GRID if grid is None else grid)
    log = log or StageLog()
    with log.stage("build_labels"):
        labels = FT.frequency_label_index(docs)
        K = FT.number_of_classes(labels)
    with log.stage("count_terms"):
        train = NB.labelled_training(docs, labels, folds)
        if random_fold_seed is not None:
            train = materialize(train.withColumn("fold", F.floor(F.rand(random_fold_seed) * folds).cast("int")))
        counts = NB.fold_class_term_counts(train)
        if stem:
            stems = stem_table(docs)
            counts = (counts.join(stems, "term").groupBy("fold", "label_index", F.col("stem").alias("term"))
                      .agg(F.sum("n").alias("n")))
        counts = materialize(counts)
    with log.stage("build_vocabulary"):
        vocab = NB.vocabulary_from_counts(counts, FT.MAX_VOCABULARY)
    with log.stage("fit_models"):
        models = NB.ModelSet(counts, NB.class_rows(train), vocab, K, folds)
        scorer = models.for_surface_terms(stems) if stem else models
    if folds == 1 and not valid:
        return Fitted(docs, labels, vocab, models, grid, None)
    with log.stage("score"):
        lab = F.broadcast(labels.select("label", "label_index"))
        held = (docs.where(F.col("split") == "valid").join(lab, "label", "left")
                 .withColumn("model", F.lit(NB.FULL_MODEL)))
        rows = held.select(*KEYS, "model", "tokens")
        if folds > 1:
            rows = train.select(*KEYS, F.col("fold").alias("model"), "tokens").unionByName(rows)
        scored = NB.score_rows(rows, scorer, grid, KEYS)
        # Tuning compares predictions only; their scores for the whole grid need not be stored.
        scored = materialize(scored.drop("scores", "probabilities") if folds > 1 else scored)
    return Fitted(docs, labels, vocab, models, grid, scored)


def _at_grid(scored: DataFrame) -> DataFrame:
    """One row per scored question and grid position ``g`` with its prediction."""
    return scored.select("*", F.posexplode("prediction_index").alias("g", "pred"))


def fold_scores(fit: Fitted) -> DataFrame:
    """``(smoothing, f1_fold0.., mean_f1, chosen)`` from the fold models."""
    folds = fit.models.folds
    cv = _at_grid(fit.scored.where((F.col("split") == "train") & (F.col("model") >= 0)))
    confusion = cv.groupBy("g", "model", "label_index", "pred").agg(F.sum("copies").alias("n"))
    f1 = M.weighted_metrics(confusion, ["g", "model"], "label_index", "pred")
    wide = f1.groupBy("g").pivot("model", list(range(folds))).agg(F.first("weighted_f1"))
    grid = fit.grid
    smoothing = F.element_at(F.array(*[F.lit(float(a)) for a in grid]), F.col("g") + 1)
    per = wide.select("g", smoothing.alias("smoothing"),
                      *[F.coalesce(F.col(str(f)), F.lit(0.0)).alias(f"f1_fold{f}") for f in range(folds)])
    per = per.withColumn("mean_f1", sum(F.col(f"f1_fold{f}") for f in range(folds)) / folds)
    # At most len(grid) rows: picking the first best in grid order over all of them is a tiny window.
    best = F.min_by("g", F.struct(-F.col("mean_f1"), F.col("g"))).over(Window.partitionBy())
    return per.withColumn("chosen", F.col("g") == best)


def validation_predictions(fit: Fitted, g: int) -> DataFrame:
    """Validation questions at grid position ``g``: label and predicted label strings."""
    lab = F.broadcast(fit.labels.select(F.col("label_index").alias("pred"), F.col("label").alias("prediction")))
    v = fit.scored.where(F.col("split") == "valid").select(
        "*", F.col("prediction_index")[g].alias("pred"),
        *[F.col(c)[g].alias(name) for c, name in (("scores", "score"), ("probabilities", "prob")) if c in fit.scored.columns])
    return v.join(lab, "pred", "left")


def validation_metrics(fit: Fitted, g: int) -> DataFrame:
    v = validation_predictions(fit, g).where(F.col("label").isNotNull())
    confusion = v.groupBy("label", "prediction").agg(F.sum("copies").alias("n"))
    return M.weighted_metrics(confusion, [], "label", "prediction")


def classify_questions(spark: SparkSession, tables_dir: str, stop: str = "file", stem: bool = False,
                       stage_log_dir: str | None = None) -> DataFrame:
    """Tune smoothing on three hash folds, refit, and report validation metrics.

    Seconds per job stage are written as a stage log to ``stage_log_dir``
    (by default a new folder under the shared folder).
    """
    log = StageLog()
    fit = fit_and_score(spark, tables_dir, stop, stem, log=log)
    with log.stage("tune"):
        cv = fold_scores(fit).where("chosen").select("g", "smoothing").collect()
    g, a = cv[0]["g"], cv[0]["smoothing"]
    with log.stage("evaluate"):
        out = materialize(validation_metrics(fit, g).select(
            F.lit(float(a)).alias("smoothing"), "accuracy", "weighted_f1", "weighted_precision",
            "weighted_recall"))
    log.write(spark, stage_log_dir or fresh_dir(spark, "classify-stage-log"))
    return out


def classify_questions_no_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned job with tokens only: no stop word is removed."""
    return classify_questions(spark, tables_dir, stop="none")


def classify_questions_seven_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned job with the seven-word inline stop list."""
    return classify_questions(spark, tables_dir, stop="seven")


def classify_questions_stemmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned job with every remaining token replaced by its English stem."""
    return classify_questions(spark, tables_dir, stem=True)


def tune_smoothing(spark: SparkSession, tables_dir: str, grid: list | None = None) -> DataFrame:
    fit = fit_and_score(spark, tables_dir, grid=grid, valid=False)
    return fold_scores(fit).select("smoothing", "f1_fold0", "f1_fold1", "f1_fold2", "mean_f1", "chosen")


def holdout_fit(spark: SparkSession, tables_dir: str, valid: bool = True) -> Fitted:
    """The full model at smoothing 1, scoring only validation rows, or none without ``valid``."""
    return fit_and_score(spark, tables_dir, grid=[1.0], folds=1, valid=valid)


def holdout_metrics_multinomial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_metrics(holdout_fit(spark, tables_dir), 0)


def score_questions_multinomial(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = validation_predictions(holdout_fit(spark, tables_dir), 0)
    return v.select("Id", "label", "prediction", F.col("pred").alias("prediction_index"),
                    F.col("score").alias("scores"), F.col("prob").alias("probabilities"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = holdout_fit(spark, tables_dir)
    v = validation_predictions(fit, 0).where(F.col("label").isNotNull())
    counts = v.groupBy("label", "prediction").agg(F.sum("copies").alias("n"))
    return all_label_pairs(fit.labels, counts)


def all_label_pairs(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """``(label, prediction, n)`` for every pair of labels, zeros included.

    Its size is that of the result, the square of the number of labels; they
    don't pass through the driver's Python.
    """
    names = labels.agg(F.sort_array(F.collect_list("label"))).scalar()
    return (labels.select("label", F.explode(names).alias("prediction")).join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = holdout_fit(spark, tables_dir)
    v = validation_predictions(fit, 0).where(F.col("label").isNotNull())
    confusion = v.groupBy("label", "prediction").agg(F.sum("copies").alias("n"))
    pc = M.per_class_counts(confusion, [], "label", "prediction")
    names = fit.labels.select(F.col("label").alias("cls"))
    # All labelled validation rows, those of labels that training lacks included.
    total = confusion.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    r = names.join(pc, "cls", "left").withColumn("total", F.lit(total))
    s, p, tp = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("s", "p", "tp"))
    return r.select(F.col("cls").alias("label"), s.alias("support"), p.alias("predicted"), tp.alias("tp"),
                    M._ratio(tp, p).alias("precision"), M._ratio(tp, s).alias("recall"),
                    M._ratio(2 * tp, s + p).alias("f1"), M._ratio(s, F.col("total")).alias("weight"))


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = holdout_fit(spark, tables_dir)
    v = validation_predictions(fit, 0).where(F.col("label").isNotNull())
    positive = F.coalesce(F.col("label_index"), F.lit(-1)) != 0
    return M.area_under_roc(v, "pred", positive, weight="copies")


def misclassified_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrongly classified validation questions, with the lead of the predicted class; only their titles are gathered."""
    v = validation_predictions(holdout_fit(spark, tables_dir), 0).where(F.col("label").isNotNull() & (F.col("label") != F.col("prediction")))
    margin = F.col("score")[F.col("pred")] - F.try_element_at(F.col("score"), F.col("label_index") + 1)
    wrong = v.select("Id", "label", "prediction", margin.alias("margin"))
    # Copies of a question are identical, so max() returns the stored title.
    titles = (question_rows(spark, tables_dir, "valid").select("Id", "Title").join(wrong.select("Id"), "Id", "left_semi")
              .groupBy("Id").agg(F.max("Title").alias("Title")))
    return wrong.join(titles, "Id").select("Id", "Title", "label", "prediction", "margin")


def fit_multinomial_model(spark: SparkSession, tables_dir: str, smoothing: float = 1.0) -> DataFrame:
    fit = fit_and_score(spark, tables_dir, grid=[smoothing], folds=1, valid=False)
    return NB.log_theta_table(fit.models, fit.labels, smoothing)


def top_terms_per_class(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent vocabulary terms per class, with their share of the class's tokens."""
    from pyspark.sql import Window
    fit = holdout_fit(spark, tables_dir, valid=False)
    t = fit.models.terms.where(F.col("model") == NB.FULL_MODEL) \
        .select("term", F.posexplode("T").alias("label_index", "count")).where(F.col("count") > 0)
    w = Window.partitionBy("label_index").orderBy(F.desc("count"), F.asc("term"))
    # row_number() <= k lets the planner keep only k rows per class in each task before the shuffle.
    top = t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    totals = fit.models.classes.where(F.col("model") == NB.FULL_MODEL).select("label_index", "T_c")
    lab = fit.labels.select("label", "label_index")
    return (top.join(F.broadcast(totals), "label_index").join(F.broadcast(lab), "label_index")
            .select("label", F.col("rank").cast("int"), "term", F.col("count").cast("bigint"),
                    (F.col("count") / F.col("T_c")).alias("share")))


def cross_validate_random_folds(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Smoothing tuned on three folds drawn at random, as a library cross-validator draws them.

    The seed defaults to a per-process value, so folds (and scores) change
    from one process to the next; pass ``seed`` to repeat a draw.
    """
    if seed is None:
        seed = hash("CrossValidator") & 0x7FFFFFFF
    fit = fit_and_score(spark, tables_dir, random_fold_seed=seed, valid=False)
    return fold_scores(fit).select("smoothing", "f1_fold0", "f1_fold1", "f1_fold2", "mean_f1", "chosen")


def random_split_dataset(spark: SparkSession, tables_dir: str, seed: int = 1234) -> DataFrame:
    """The library's seeded 70/30 ``randomSplit`` of stored training rows: ``Id, side``.

    Unlike the id-hash split, which rows fall on each side depends on how the
    table is partitioned.
    """
    from qualis.sources.tables import read_table
    rows = read_table(spark, tables_dir, "train_questions")
    a, b = rows.randomSplit([0.7, 0.3], seed)
    return (a.select("Id", F.lit("train").alias("side"))
            .unionByName(b.select("Id", F.lit("test").alias("side"))))


def tune_smoothing_auc(spark: SparkSession, tables_dir: str, grid: list | None = None, folds: int = 3) -> DataFrame:
    """Split labelled training rows 70/30 by id hash, tune smoothing by ROC area on the 70%, score the 30%.

    Vocabulary and label index come from all labelled training rows; the fold
    models and the final model are fitted on the 70% part only.
    """
    from qualis.functions.hashing import holdout_side
    grid = list(NB.GRID if grid is None else grid)
    docs = FT.load_documents(spark, tables_dir, "ascii", "file", split="train")
    labels = FT.frequency_label_index(docs)
    K = FT.number_of_classes(labels)
    every = NB.labelled_training(docs, labels, folds).withColumn("side", holdout_side(F.col("Id")))
    vocab = NB.vocabulary_from_counts(materialize(NB.fold_class_term_counts(every)), FT.MAX_VOCABULARY)
    part = every.where(F.col("side") == "train")
    models = NB.ModelSet(materialize(NB.fold_class_term_counts(part)), NB.class_rows(part), vocab, K, folds)
    rows = every.withColumn("model", F.when(F.col("side") == "train", F.col("fold")).otherwise(F.lit(NB.FULL_MODEL)))
    scored = materialize(NB.score_rows(rows.select(*KEYS, "model", "tokens"), models, grid, KEYS))
    at = _at_grid(scored)
    positive = F.col("label_index") != 0
    cv = M.area_under_roc(at.where(F.col("model") >= 0), "pred", positive, "copies", ["g", "model"])
    mean = cv.groupBy("g").agg((F.sum(F.coalesce("area_under_roc", F.lit(0.0))) / folds).alias("m"))
    best = mean.agg(F.min_by("g", F.struct(-F.col("m"), F.col("g"))).alias("g")).collect()[0]["g"]
    held = at.where((F.col("model") == NB.FULL_MODEL) & (F.col("g") == best))
    auc = M.area_under_roc(held, "pred", positive, "copies").first()["area_under_roc"]
    acc = held.agg((F.sum(F.when(F.col("pred") == F.col("label_index"), F.col("copies")).otherwise(0))
                    / F.sum("copies")).alias("accuracy")).first()["accuracy"]
    return spark.createDataFrame([(float(grid[best]), auc, acc)],
                                 "smoothing double, area_under_roc double, accuracy double")


def term_log_odds(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per class, the ``k`` terms whose smoothing-1 probability most exceeds the other classes' mean.

    ``log_odds = log_theta(c, t) - ln(mean over other classes of theta(c', t))``;
    ties by term.  Explains which words drive each class in the model.
    """
    from pyspark.sql import Window
    m = fit_multinomial_model(spark, tables_dir)
    K = m.select("label").distinct().count()
    per_term = m.groupBy("term").agg(F.sum(F.exp("log_theta")).alias("total"))
    odds = m.join(per_term, "term").select(
        "label", "term", "log_theta",
        (F.col("log_theta") - F.log((F.col("total") - F.exp("log_theta")) / F.lit(max(K - 1, 1)))).alias("log_odds"))
    # Ranked on the value rounded to 1e-9, so terms with equal counts tie exactly and fall back to term order.
    w = Window.partitionBy("label").orderBy(F.desc(F.round("log_odds", 9)), F.asc("term"))
    return (odds.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "term", "log_theta", "log_odds"))


def per_fold_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the tuning pass: per smoothing and fold, labelled training rows by true and predicted class.

    Shows which classes each smoothing value trades off; comes from the same
    single scoring pass as ``tune_smoothing`` (repeats counted).
    """
    fit = fit_and_score(spark, tables_dir, valid=False)
    cv = _at_grid(fit.scored.where((F.col("split") == "train") & (F.col("model") >= 0)))
    smoothing = F.element_at(F.array(*[F.lit(float(a)) for a in fit.grid]), F.col("g") + 1)
    names = F.broadcast(fit.labels.select(F.col("label_index").alias("pred"), F.col("label").alias("prediction")))
    counts = cv.groupBy("g", "model", "label", "pred").agg(F.sum("copies").alias("n"))
    return counts.join(names, "pred").select(smoothing.alias("smoothing"), F.col("model").cast("int").alias("fold"),
                                             "label", "prediction", F.col("n").cast("bigint").alias("n"))

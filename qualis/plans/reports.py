"""What the smoothing-1 classifier tells authors and maintainers about questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualis.functions import text as T
from qualis.functions.hashing import holdout_side
from qualis.operators import features as FT
from qualis.operators import metrics as M
from qualis.operators import multinomial as NB
from qualis.operators.ordering import sum_before
from qualis.plans import classify
from qualis.plans.saved import class_counts, model_from_counts
from qualis.session import materialize
from qualis.sources.tables import BROADCAST_IDS, distinct_question_rows, question_rows, stop_words

HIGH_QUALITY = "HQ"


def question_feedback(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` terms that speak most against high quality in each question predicted otherwise.

    A term's weight is its count times how much likelier the predicted class
    makes it than high quality does, as a difference of logarithms.
    """
    fit = classify.holdout_fit(spark, tables_dir)
    high = fit.labels.where(F.col("label") == HIGH_QUALITY).first()
    if high is None:
        return spark.createDataFrame([], "Id bigint, rank int, prediction string, term string, count bigint, weight double")
    sizes = F.array(*[F.lit(z) for z in fit.models.constants([1.0]).first()["lz"][0]])
    theta = fit.models.terms.select("term", F.zip_with("T", sizes, lambda t, z: F.log(t + 1) - z).alias("theta"))
    low = (classify.validation_predictions(fit, 0).where(F.col("pred") != high["label_index"])
           .select("Id", "copies", "pred", "prediction"))
    found = (fit.docs.where(F.col("split") == "valid").select("Id", F.explode("tokens").alias("term"))
             .groupBy("Id", "term").agg(F.count(F.lit(1)).alias("n")))
    count = (F.col("n") / F.col("copies")).cast("bigint")
    weight = F.round(count * (F.col("theta")[F.col("pred")] - F.col("theta")[high["label_index"]]), 6)
    order = Window.partitionBy("Id").orderBy(F.desc("weight"), F.asc("term"))
    return (found.join(low, "Id").join(theta, "term")
            .select("Id", "prediction", "term", count.alias("count"), weight.alias("weight")).where("weight > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("Id", "rank", "prediction", "term", "count", "weight"))


def tag_list() -> Column:
    """The distinct tags of a question, from ``Tags`` like ``<a><b>``."""
    return F.array_distinct(F.regexp_extract_all("Tags", F.lit("<([^>]+)>"), F.lit(1)))


def quality_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: labelled questions, the share of high quality, and how often the classifier is right on validation ones."""
    predicted = (classify.validation_predictions(classify.holdout_fit(spark, tables_dir), 0)
                 .select(F.lit("valid").alias("split"), "Id", "prediction"))
    tagged = (distinct_question_rows(spark, tables_dir).where(F.col("Y").isNotNull())
              .select("split", "Id", "Y", tag_list().alias("tags")).join(predicted, ["split", "Id"], "left")
              .select("split", "Y", "prediction", F.explode("tags").alias("tag")))
    tested = F.col("split") == "valid"
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"), F.avg((F.col("Y") == HIGH_QUALITY).cast("int")).alias("hq_share"),
        F.count_if(tested).alias("tested"),
        F.avg(F.when(tested, (F.col("prediction") == F.col("Y")).cast("int"))).alias("accuracy"))


def backtest_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the classifier ages: trained on questions from before each year, tested on that year and every later one.

    Training text is counted once by year; each year's model comes from the
    counts before it.
    """
    words = FT.word_list(stop_words(spark, tables_dir), lowercase=True)
    rows = question_rows(spark, tables_dir).where(F.col("Y").isNotNull()).withColumn("year", F.year("CreationDate"))
    docs = FT.ascii_documents(rows, words)
    counts = materialize(class_counts(docs.where(F.col("split") == "train"), "year"))
    tests = docs.where(F.col("split") == "valid")
    out = spark.createDataFrame([], "cutoff_year int, test_year int, train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double")
    for cutoff in sorted(r["year"] for r in rows.where(F.col("split") == "valid").select("year").distinct().collect()):
        earlier = counts.where(F.col("year") < cutoff)
        trained = earlier.where("term IS NULL").agg(F.sum("n")).first()[0]
        if trained is None:
            continue
        labels, models = model_from_counts(earlier.groupBy("label", "term").agg(F.sum("n").alias("n")))
        later = (tests.where(F.col("year") >= cutoff).join(F.broadcast(labels.select("label", "label_index")), "label", "left")
                 .withColumn("model", F.lit(NB.FULL_MODEL)))
        names = F.broadcast(labels.select(F.col("label").alias("prediction"), F.col("label_index").alias("pred")))
        confusion = materialize(NB.score_rows(later, models, [1.0], [*classify.KEYS, "year"])
                                .withColumn("pred", F.col("prediction_index")[0]).join(names, "pred")
                                .groupBy("year", "label", "prediction").agg(F.sum("copies").alias("n")))
        scores = M.weighted_metrics(confusion, ["year"]).join(confusion.groupBy("year").agg(F.sum("n").alias("test_rows")), "year")
        out = out.unionByName(scores.select(F.lit(cutoff).alias("cutoff_year"), F.col("year").alias("test_year"),
                                            F.lit(trained).cast("bigint").alias("train_rows"), "test_rows", "accuracy", "weighted_f1"))
    return out


def suggest_tags(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` likeliest tags of every validation question, learned from the words of the tagged training questions.

    A multinomial model with a class for each tag; a question counts in full
    under each of its tags.  Ties go to the tag that comes first.
    """
    words = FT.word_list(stop_words(spark, tables_dir), lowercase=True)
    known = distinct_question_rows(spark, tables_dir, "train", spread_scan=True).drop("copies").withColumn("tags", tag_list())
    docs = FT.ascii_documents(known.where(F.size("tags") > 0), words)
    labels = FT.alphabetical_label_index(docs.select("split", F.explode("tags").alias("label")))
    classes = FT.number_of_classes(labels)
    counts = materialize(NB.shared_term_counts(docs, labels))
    vocab = NB.vocabulary_from_counts(counts, FT.MAX_VOCABULARY)
    by_tag = counts.select("term", F.inline(F.arrays_zip(F.col("labels").alias("label_index"), F.col("counts").alias("n"))))
    rows = labels.select(F.lit(0).alias("fold"), "label_index", F.col("n").alias("n_c"))
    model = NB.ModelSet(by_tag, rows, vocab, classes, folds=1)
    asked = FT.ascii_documents(question_rows(spark, tables_dir, "valid").withColumn("tags", tag_list()), words)
    scored = NB.score_rows(asked.withColumn("model", F.lit(NB.FULL_MODEL)), model, [1.0], ["Id", "tags"])
    ranked = F.sort_array(F.transform(F.col("scores")[0], lambda s, i: F.struct((-F.round(s, 6)).alias("worse"), i.alias("label_index"))))
    return (scored.select("Id", "tags", F.posexplode(F.slice(ranked, 1, k)).alias("at", "found"))
            .join(F.broadcast(labels), F.col("found.label_index") == F.col("label_index"))
            .select("Id", (F.col("at") + 1).cast("int").alias("rank"), F.col("label").alias("tag"),
                    F.array_contains("tags", F.col("label")).alias("correct")))


def moderation_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many questions moderators must read, least promising first, to find 10, 20, ... 100% of the low-quality ones.

    A question's margin is the score of high quality less the best other one.
    Questions with equal margins are read together.
    """
    fit = classify.holdout_fit(spark, tables_dir)
    high = fit.labels.where(F.col("label") == HIGH_QUALITY).first()
    schema = "share_pct int, cut double, reviewed bigint, found bigint, precision double, effort double"
    if high is None or fit.labels.count() < 2:
        return spark.createDataFrame([], schema)
    at = high["label_index"]
    others = F.array_max(F.filter("score", lambda _, i: i != at))
    read = (classify.validation_predictions(fit, 0).where(F.col("label").isNotNull())
            .groupBy(F.round(F.col("score")[at] - others, 6).alias("cut"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") != HIGH_QUALITY).alias("low")))
    running = materialize(sum_before(sum_before(read, ["cut"], "n", "n_before"), ["cut"], "low", "low_before"))
    every, low = running.agg(F.sum("n"), F.sum("low")).first()
    reviewed, found = F.col("n_before") + F.col("n"), F.col("low_before") + F.col("low")
    reached = F.filter(F.array(*[F.lit(s) for s in range(10, 101, 10)]),
                       lambda s: (100 * F.col("low_before") < s * F.lit(low)) & (s * F.lit(low) <= 100 * found))
    return running.where("low > 0").select(
        F.explode(reached).alias("share_pct"), "cut", reviewed.alias("reviewed"), found.alias("found"),
        (found / reviewed).alias("precision"), (reviewed / F.lit(every)).alias("effort"))


def evaluate_without_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smoothing-1 classifier on a test set that shares no text with its training part: sizes and four metrics.

    Labelled questions of both tables are pooled; questions with the same text
    go to one side together, by the hash of their smallest id.
    """
    pool = (distinct_question_rows(spark, tables_dir, spread_scan=True).drop("copies").where(F.col("Y").isNotNull())
            .withColumn("digest", F.sha2(T.question_text(), 256)))
    reposts = materialize(pool.groupBy("digest").agg(F.min("Id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select("digest", "first_id"))
    if reposts.count() <= BROADCAST_IDS:
        reposts = F.broadcast(reposts)
    side = holdout_side(F.coalesce("first_id", "Id"))
    rows = pool.join(reposts, "digest", "left").withColumn("split", F.when(side == "train", "train").otherwise("valid"))
    words = FT.word_list(stop_words(spark, tables_dir), lowercase=True)
    fit = classify.fit_documents(FT.ascii_documents(rows, words), grid=[1.0], folds=1)
    tested = fit.scored.where("split = 'valid'").agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")).first()[0]
    return classify.validation_metrics(fit, 0).select(
        F.lit(fit.labels.agg(F.sum("n")).first()[0]).cast("bigint").alias("train_size"), F.lit(tested).cast("bigint").alias("test_size"), "*")

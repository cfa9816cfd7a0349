"""Hand-made inputs whose right result is known without a second implementation."""

from __future__ import annotations

import datetime

import pytest
from tests.conftest import write_tables
from pyspark.sql import functions as F

from qualis.operators import features as FT
from qualis.operators import runlogs as R
from qualis.plans import classify, gaussian, questions, runs, streams
from qualis.sources import tables
from qualis.sources.files import read_stop_word_file
from qualis.streaming.sinks import BatchLog

QUESTIONS = "Id bigint, Title string, Body string, Tags string, CreationDate timestamp_ntz, Y string"
DAY = datetime.datetime(2020, 1, 1)


def question(i, text, label):
    return (i, text, "", "<a>", DAY, label)


@pytest.mark.parametrize("tail", ["]}", "] x", "}", " x", "{}", ",1", '],"y":[1'])
def test_a_stale_tail_makes_a_log_invalid(spark, tail):
    # Made-up logs, deliberately corrupted by what an earlier, longer file left behind.
    stage, process = '{"s": [{}, {}, 1.5]}', '{"processes": [{"PID": 1}]}'
    rows = [("good", 1, stage, process), ("bad", 2, stage + tail, process + tail)]
    table = spark.createDataFrame(rows, "path string, run_id bigint, stage string, process string")
    for column, status in (("stage", R.stage_file_status), ("process", R.process_file_status)):
        got = {r["path"]: r["valid"] for r in status(table.withColumn("content", F.col(column))).collect()}
        assert got == {"good": True, "bad": False}


def test_a_class_absent_from_a_fold_is_never_predicted_without_smoothing(spark, tmp_path):
    rows = [question(i, f"alpha beta word{i % 3}", "HQ" if i % 2 else "LQ_EDIT") for i in range(30)] + [question(99, "alpha beta", "LQ_CLOSE")]
    folder = write_tables(spark, tmp_path, {"train_questions": (rows, QUESTIONS), "stop_words": ([(1, "the")], "line_no int, word string")})
    got = classify.per_fold_confusion(spark, folder).where("smoothing = 0").collect()
    rare = next(r["fold"] for r in got if r["label"] == "LQ_CLOSE")
    assert all(r["prediction"] != "LQ_CLOSE" for r in got if r["fold"] == rare)


def test_weights_count_labels_that_training_lacks(spark, tmp_path):
    tables = {"train_questions": ([question(i, f"alpha {i}", "HQ") for i in range(4)], QUESTIONS),
              "valid_questions": ([question(10, "alpha", "HQ"), question(11, "alpha", "new")], QUESTIONS),
              "stop_words": ([(1, "the")], "line_no int, word string")}
    got = classify.per_class_metrics(spark, write_tables(spark, tmp_path, tables)).collect()
    assert [(r["label"], r["weight"]) for r in got] == [("HQ", 0.5)]


def test_stop_word_lists_of_any_size_give_the_same_tokens(spark, monkeypatch):
    rows = spark.createDataFrame([("train", *question(i, t, "HQ")) for i, t in enumerate(["b the a b", "the", "", "the x the"])],
                                 "split string, " + QUESTIONS)
    words = spark.createDataFrame([("The",), ("x",), (None,)], "word string")
    few = FT.ascii_documents(rows, FT.word_list(words, lowercase=True))
    monkeypatch.setattr(FT, "INLINE_WORDS", 1)
    many = FT.ascii_documents(rows, FT.word_list(words, lowercase=True))
    assert many.columns == few.columns
    assert sorted(many.collect()) == sorted(few.collect()) and many.where("Id = 0").first()["tokens"] == ["b", "a", "b"]


def test_many_labels_are_numbered(spark):
    docs = spark.range(10_001).select(F.lit("train").alias("split"), F.format_string("l%05d", "id").alias("label"))
    got = FT.alphabetical_label_index(docs)
    assert got.where("label_index = cast(substr(label, 2) as int)").count() == 10_001


def test_an_empty_last_line_is_a_stop_word_entry(spark, tmp_path):
    (tmp_path / "words.txt").write_bytes(b"the\na\n")
    assert [r["word"] for r in read_stop_word_file(spark, str(tmp_path / "words.txt")).orderBy("line_no").collect()] == ["the", "a", ""]


def test_times_without_zone_ignore_the_session_zone(spark, tmp_path):
    # Clocks in New York skip from 02:00 to 03:00 on this day.
    log = ('{"processes": [{"PID": 1, "Process name": "java", "Create time": "2020-03-08 01:30:00", "Current time": "2020-03-08 02:30:00"},'
           '{"PID": 1, "Process name": "java", "Create time": null, "Current time": "2020-03-08 09:30:00"},'
           '{"PID": 2, "Process name": "java", "Create time": "2020-03-08 05:00:00", "Current time": "2020-03-08 06:00:00"}]}')
    folder = write_tables(spark, tmp_path, {"process_logs": ([("p", 1, log)], "path string, run_id bigint, content string")})
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = runs.process_timeline(spark, folder).where("pos = 1").select(F.col("finish").cast("string"), "start", "finish").first()
        assert first[0] == "2020-03-08 02:30:00"
        from qualis.functions.numbers import seconds_between
        one = spark.sql("SELECT timestamp_ntz'2020-03-08 01:30:00' a, timestamp_ntz'2020-03-08 03:30:00' b")
        assert one.select(seconds_between(F.col("a"), F.col("b"))).first()[0] == 7200.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The row without a create time is ignored, so the two processes never overlap.
    assert runs.max_concurrent_processes(spark, folder).first()["max_alive"] == 1


def test_exported_logs_with_line_feeds_stay_one_document(spark, tmp_path):
    # Made-up snapshots: one spans lines, one has text after its object.
    calls = [(1, 1, "load", '{"a":\n1}', '{"a":1} tail', 2.0, DAY)]
    schema = "run_id bigint, call_seq int, stage string, before string, after string, duration_s double, logged_at timestamp"
    folder = write_tables(spark, tmp_path, {"stage_calls": (calls, schema)})
    got = streams.export_stage_logs_json(spark, folder).collect()
    import json
    assert [json.loads(r["content"]) for r in got] == [{"load": [{"a": 1}, '{"a":1} tail', 2.0]}]


def test_a_failed_read_is_not_an_empty_log(spark, tmp_path):
    assert BatchLog(str(tmp_path / "none")).read(spark, "a int").count() == 0
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        BatchLog("nosuchstore://x/y").read(spark, "a int").count()


def test_settled_rows_give_way_to_newer_batches(spark, tmp_path):
    log = BatchLog(str(tmp_path / "log"), ["k"])
    schema = "k string, v int"
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write(spark.createDataFrame([("a", 2)], schema), 10)
    for _ in range(2):
        log.settle(spark)
        assert sorted(map(tuple, log.read(spark, schema).collect())) == [("a", 2), ("b", 1)]
    log.write(spark.createDataFrame([("b", 3), ("c", 3)], schema), 11)
    want = [("a", 2), ("b", 3), ("c", 3)]
    assert sorted(map(tuple, log.read(spark, schema).collect())) == want
    log.settle(spark)
    assert sorted(map(tuple, log.read(spark).collect())) == want


def test_long_stop_word_lists_change_no_result(spark, small_dir, monkeypatch):
    jobs = [questions.filter_stop_words, questions.stem_question_tokens, questions.clean_question_text, questions.long_tokens,
            questions.compare_profiles, questions.stemmed_vocabulary]
    few = [sorted(map(repr, job(spark, str(small_dir)).collect())) for job in jobs]
    monkeypatch.setattr(FT, "INLINE_WORDS", 1)  # longer lists are joined
    assert [sorted(map(repr, job(spark, str(small_dir)).collect())) for job in jobs] == few


def carried(df):
    """The columns of every shuffle in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]


def test_questions_without_copies_are_projected_in_place(spark, tmp_path, monkeypatch):
    rows = [question(i, f"alpha beta {i % 3}", "HQ") for i in range(20)]
    folder = write_tables(spark, tmp_path, {"train_questions": (rows, QUESTIONS), "valid_questions": ([*rows[:3], rows[0], rows[0]], QUESTIONS),
                                            "stop_words": ([(1, "the")], "line_no int, word string")})
    for job in (questions.question_text, questions.tokenize_questions, questions.filter_stop_words, questions.clean_question_text):
        assert carried(job(spark, folder)) == [] and job(spark, folder).count() == 23
    texts = sorted(map(tuple, questions.question_text(spark, folder).collect()))
    monkeypatch.setattr(tables, "BROADCAST_IDS", 0)  # more repeated ids than are sent to every task
    assert sorted(map(tuple, questions.question_text(spark, folder).collect())) == texts


def test_a_saved_gaussian_model_predicts_without_training_questions(spark, small_dir, tmp_path):
    fitted = sorted(gaussian.predict_with_saved_gaussian_model(spark, str(small_dir)).collect())
    assert fitted == sorted(gaussian.score_questions_gaussian(spark, str(small_dir)).collect())
    gaussian.G.Scorer.of(gaussian.fit_gaussian(spark, str(small_dir)).model).save(str(tmp_path / "model"))
    for table in ("valid_questions", "stop_words"):
        (tmp_path / "only").mkdir(exist_ok=True)
        (tmp_path / "only" / f"{table}.parquet").symlink_to(small_dir / f"{table}.parquet")
    assert sorted(gaussian.predict_with_saved_gaussian_model(spark, str(tmp_path / "only"), str(tmp_path / "model")).collect()) == fitted


@pytest.fixture
def question_folder(spark, tmp_path):
    """Questions with copies, without text, label or known terms; Arrow batches of three rows cut most of them."""
    train = [question(*q) for q in [(1, "b a b the", "HQ"), (1, "b a b the", "HQ"), (2, "c b", "LQ_EDIT"), (3, None, "HQ"), (4, "the", "HQ"), (5, "a zeta", None)]]
    valid = [question(*q) for q in [(1, "c c x b", "new"), (2, "", "LQ_EDIT")]]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "3")
    yield write_tables(spark, tmp_path, {"train_questions": (train, QUESTIONS), "valid_questions": (valid, QUESTIONS),
                                         "stop_words": ([(1, "the")], "line_no int, word string")})
    spark.conf.set(batch, before)


def gathered_without_sorting(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" not in plan and "Sort" not in plan


def test_dense_rows_hold_no_more_than_a_batch(spark, question_folder):
    found = questions.dense_term_rows(spark, question_folder)
    assert gathered_without_sorting(found)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        ("train", 1, [2, 1, 0], "HQ"), ("train", 2, [1, 0, 1], "LQ_EDIT"), ("train", 3, [0, 0, 0], "HQ"), ("train", 4, [0, 0, 0], "HQ"),
        ("train", 5, [0, 1, 0], None), ("valid", 1, [1, 0, 2], "new"), ("valid", 2, [0, 0, 0], "LQ_EDIT")]


def test_features_hold_no_more_than_a_batch(spark, question_folder):
    found = questions.featurize_questions(spark, question_folder)
    assert gathered_without_sorting(found)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        ("train", 1, 0, [0, 1], [2, 1]), ("train", 2, 1, [0, 2], [1, 1]), ("train", 3, 0, [], []), ("train", 4, 0, [], []),
        ("train", 5, None, [1], [1]), ("valid", 1, None, [0, 2], [1, 2]), ("valid", 2, 1, [], [])]

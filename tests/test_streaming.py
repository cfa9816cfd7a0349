"""Streaming jobs resume from their checkpoint without losing or doubling input."""

from __future__ import annotations

from pyspark.sql import functions as F

from qualis.plans import questions, runs
from qualis.sources.tables import read_table
from qualis.streaming import jobs as J


def _land(df, folder, parts, tag="a"):
    """Write ``df`` as several parquet folders beside each other, one per part, in arrival order."""
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.mode("append").parquet(str(folder / f"{tag}{i}"))


def test_word_counts_resume(spark, small_dir, tmp_path):
    rows = read_table(spark, str(small_dir), "train_questions")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    ids = sorted(r["Id"] for r in rows.select("Id").distinct().collect())
    mid = ids[len(ids) // 2]
    _land(rows, landing, [F.col("Id") < mid])
    stream = J.source(spark, str(landing / "*"), str(small_dir / "train_questions.parquet"), 1)
    J.word_counts(spark, stream, out)
    _land(rows, landing, [F.col("Id") >= mid], tag="b")
    stream = J.source(spark, str(landing / "*"), str(small_dir / "train_questions.parquet"), 1)
    got = J.word_counts(spark, stream, out)
    want = questions.corpus_word_counts(spark, str(small_dir))
    assert sorted(got.collect()) == sorted(want.collect())


def test_daily_counts_ignore_redelivered_ids(spark, small_dir, tmp_path):
    rows = read_table(spark, str(small_dir), "train_questions")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    _land(rows, landing, [F.lit(True)])
    like = str(small_dir / "train_questions.parquet")
    J.daily_class_counts(spark, J.source(spark, str(landing / "*"), like), out)
    # The whole table arrives a second time, after a restart.
    _land(rows, landing, [F.lit(True)], tag="again")
    got = J.daily_class_counts(spark, J.source(spark, str(landing / "*"), like), out)
    want = rows.dropDuplicates(["Id"]).groupBy(F.to_date("CreationDate").alias("day"), F.col("Y").alias("label")) \
        .agg(F.count(F.lit(1)).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_stage_call_compaction_resume(spark, small_dir, tmp_path):
    calls = read_table(spark, str(small_dir), "stage_calls")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    _land(calls, landing, [F.col("call_seq") <= 3])
    like = str(small_dir / "stage_calls.parquet")
    J.compact_stage_calls(spark, J.source(spark, str(landing / "*"), like, 1), out)
    _land(calls, landing, [F.col("call_seq") > 3, F.col("call_seq") == 2], tag="b")  # late and repeated deliveries
    got = J.compact_stage_calls(spark, J.source(spark, str(landing / "*"), like, 1), out)
    c = calls.dropDuplicates(["run_id", "call_seq"])
    last = c.groupBy("run_id", "stage").agg(F.max("call_seq").alias("call_seq"), F.count(F.lit(1)).alias("calls"),
                                           F.min("call_seq").alias("first_seq"))
    want = last.join(c, ["run_id", "stage", "call_seq"]).select("run_id", "stage", "first_seq", "call_seq", "calls",
                                                                 "before", "after", "duration_s")
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())


def test_stage_log_stream_equals_batch(spark, small_dir, tmp_path):
    files = read_table(spark, str(small_dir), "stage_logs")
    landing = tmp_path / "landing"
    _land(files, landing, [F.col("run_id") % 2 == 0, F.col("run_id") % 2 == 1])
    got = J.stage_log_files(spark, J.source(spark, str(landing / "*"), str(small_dir / "stage_logs.parquet"), 1),
                            str(tmp_path / "out"))
    want = runs.parse_stage_logs(spark, str(small_dir))
    assert sorted(got.collect()) == sorted(want.collect())


def test_log_streams_and_progress_resume(spark, small_dir, tmp_path):
    """Half of each table arrives, the job stops, and the rest arrives with a late part."""
    from qualis.plans import streams
    for table, job, batch, cut in (
            ("stage_logs", J.stage_log_files, runs.parse_stage_logs, F.col("run_id") % 2 == 0),
            ("process_logs", J.process_log_files, runs.parse_process_logs, F.col("run_id") % 2 == 0),
            ("stage_calls", J.run_progress, streams.stream_run_progress, F.col("call_seq") % 3 == 1)):
        rows, like = read_table(spark, str(small_dir), table), str(small_dir / f"{table}.parquet")
        landing, out = tmp_path / table, str(tmp_path / f"{table}-out")
        _land(rows, landing, [cut])
        job(spark, J.source(spark, str(landing / "*"), like, 1), out)
        _land(rows, landing, [~cut], tag="b")
        got = job(spark, J.source(spark, str(landing / "*"), like, 1), out)
        want = batch(spark, str(small_dir))
        key = [c for c in ("path", "run_id", "pos", "stage") if c in want.columns]
        near = [F.round(c, 6).alias(c) if c == "total_s" else F.col(c) for c in want.columns]
        assert got.select(near).orderBy(key).collect() == want.select(near).orderBy(key).collect(), table


def test_stream_scoring_scores_each_id_once(spark, small_dir, tmp_path):
    from qualis.plans import classify, streams
    rows = read_table(spark, str(small_dir), "valid_questions")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    like = str(small_dir / "valid_questions.parquet")
    scorer = streams.multinomial_scorer(spark, str(small_dir))
    ids = sorted(r["Id"] for r in rows.select("Id").distinct().collect())
    mid = ids[len(ids) // 2]
    _land(rows, landing, [F.col("Id") < mid])
    J.score_stream(spark, J.source(spark, str(landing / "*"), like), out, scorer)
    # After a restart, the rest arrives together with a second copy of the first half.
    _land(rows, landing, [F.col("Id") >= mid, F.col("Id") < mid], tag="b")
    got = J.score_stream(spark, J.source(spark, str(landing / "*"), like), out, scorer).collect()
    assert len(got) == len({r["Id"] for r in got}) == len(ids)
    want = classify.score_questions_multinomial(spark, str(small_dir)) \
        .select("Id", "label", "prediction", "prediction_index").collect()
    assert sorted(got) == sorted(want)

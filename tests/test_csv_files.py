"""CSV files read by many tasks give back exactly what was written."""

from __future__ import annotations

import csv
import datetime
import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from qualis.plans import classify
from qualis.plans.own_files import classify_files
from qualis.sources.csv_files import read_csv
from tests.conftest import write_tables


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of 200 bytes, so that records cross one or many of them."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ["200", "0"], strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def write(path, header, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(header)
        writer.writerows(["" if v is None else v for v in r] for r in rows)


def test_large_files_are_read_by_many_tasks(spark, tmp_path, small_blocks):
    rng = random.Random(5)
    # Made-up fields that hold all that can mislead a reader of lines.
    parts = ["a", "é", ",", '"', '""', "\n", "\r\n", "\n\n", " ", "NA", "word " * 20, '"\n"', "1,2\n3,4", "x" * 700]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 6))) or None, rng.choice(["", None, "end"]) or None) for i in range(300)]
    folder = tmp_path / "csv"
    folder.mkdir()
    header = ["id", "a long name\nover two lines, " * 12, "last"]
    for n, end in enumerate(["\n", "\r\n", "\n"]):
        write(folder / f"part-{n}.csv", header, rows[n * 100:n * 100 + 100], end)
    found = read_csv(spark, str(folder))
    assert found.rdd.getNumPartitions() > 30
    assert found.columns == header and dict(found.dtypes)["id"] == "bigint"
    assert sorted(map(tuple, found.collect())) == rows


def test_a_record_that_leaves_the_block_of_the_header_is_kept(spark, tmp_path, small_blocks):
    for n in range(2):
        write(tmp_path / f"part-{n}.csv", ["id", "text"], [(n * 10 + i, f"{n} {i}\n" * 30) for i in range(10)])
    expected = [(n * 10 + i, f"{n} {i}\n" * 30) for n in range(2) for i in range(10)]
    assert sorted(map(tuple, read_csv(spark, str(tmp_path)).collect())) == expected
    schema = StructType([StructField("id", LongType()), StructField("text", StringType())])
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), schema).collect())) == expected


def test_types_are_found_and_text_stays(spark, tmp_path):
    write(tmp_path / "a.csv", ["n", "x", "at", "flag", "text", "none", "mixed"],
          [("007", "1.5", "2020-03-08 02:30:00.25", "true", "01", None, "1"), (None, "2", "2020-03-09 00:00:00", "false", "2", None, "one")])
    found = read_csv(spark, str(tmp_path / "a.csv"), text=("text",))
    assert [kind for _, kind in found.dtypes] == ["bigint", "double", "timestamp_ntz", "boolean", "string", "string", "string"]
    assert tuple(found.where("n = 7").first()) == (7, 1.5, datetime.datetime(2020, 3, 8, 2, 30, 0, 250000), True, "01", None, "1")


def test_files_without_rows_or_with_other_columns(spark, tmp_path):
    write(tmp_path / "a.csv", ["n", "t"], [])
    assert read_csv(spark, str(tmp_path / "a.csv")).columns == ["n", "t"] and read_csv(spark, str(tmp_path / "a.csv")).count() == 0
    write(tmp_path / "b.csv", ["n", "u"], [("1", "x")])
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_names_and_order_of_columns_never_change_a_prediction(spark, tmp_path):
    day = datetime.datetime(2020, 1, 1)
    texts = ["spark join help", "join\nurgent", "plan, \"plan\"", "urgent help", None]
    train = [(i, texts[i % 5], f"body {i % 3}", "<a>", day, ["HQ", "LQ_EDIT", None][i % 3]) for i in range(40)]
    valid = [(100 + i, t, "body 1", "<a>", day, "HQ") for i, t in enumerate(texts)]
    schema = "Id bigint, Title string, Body string, Tags string, CreationDate timestamp_ntz, Y string"
    words = [(1, "The")]
    folder = write_tables(spark, tmp_path, {"train_questions": (train, schema), "valid_questions": (valid, schema),
                                            "stop_words": (words, "line_no int, word string")})
    for name, rows in (("train", train), ("valid", valid)):
        write(tmp_path / f"{name}.csv", ["rated", "the.text", "more", "no", "extra"], [(r[5], r[1], r[2], r[0], 1) for r in rows])
    found = classify_files(spark, str(tmp_path / "train.csv"), str(tmp_path / "valid.csv"), spark.createDataFrame(words, "line_no int, word string"),
                           id_column="no", text_columns=["the.text", "more"], label_column="rated")
    assert found.columns == ["rated", "no", "extra", "prediction"]
    expected = {r["Id"]: r["prediction"] for r in classify.score_questions_multinomial(spark, folder).collect()}
    assert {r["no"]: r["prediction"] for r in found.collect()} == expected


def test_files_are_taken_apart_once(spark, tmp_path):
    write(tmp_path / "a.csv", ["n", "text"], [(1, "a\nb"), (2, None), (2, None)])
    found = read_csv(spark, str(tmp_path / "a.csv"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "Scan text" not in plan
    assert sorted(map(repr, map(tuple, found.collect()))) == ["(1, 'a\\nb')", "(2, None)", "(2, None)"]

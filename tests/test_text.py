"""Tokenizers, stop-word filters, term bags, number parsing and stemming."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qualis.functions import numbers as N
from qualis.functions import text as T
from qualis.functions.stemmer import stem

SAMPLE = "<p>Don't use C++ in café_2, x=1!</p>"
STOP = ["don", "t", "in", "the", "a", "be"]  # a small invented stop list


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_ascii_tokens(spark):
    assert one(spark, T.ascii_tokens(F.col("s")), SAMPLE) == "p don t use c in caf _2 x 1 p".split()
    assert one(spark, T.ascii_tokens(F.col("s")), "") == []
    assert one(spark, T.ascii_tokens(F.col("s")), "!!!") == []


def test_unicode_tokens(spark):
    assert one(spark, T.unicode_tokens(F.col("s")), SAMPLE) == "p don t use c in café_2 x 1 p".split()
    assert one(spark, T.normalize_unicode(F.col("s")), " A-b ") == " a b "


def test_clean_and_long_tokens(spark):
    cleaned = T.drop_words(T.unicode_tokens(F.col("s")), STOP)
    assert one(spark, T.join_tokens(cleaned), SAMPLE) == "p use c café_2 x 1 p"
    assert one(spark, T.long_tokens(cleaned), SAMPLE) == ["use", "café_2"]


def test_stop_words_keep_order_and_repeats(spark):
    assert one(spark, T.drop_words(T.ascii_tokens(F.col("s")), ["the"]), "spark the spark") == ["spark", "spark"]


def test_question_text_nulls(spark):
    df = spark.createDataFrame([(None, None), ("NA", "b")], "Title string, Body string")
    assert [r[0] for r in df.select(T.question_text()).collect()] == [" ", "NA b"]


@settings(max_examples=12, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aZ_9 -.é\n<>'")), max_size=40))
def test_ascii_tokens_match_python(spark, text):
    expected = re.findall(r"[a-z0-9_]+", text.lower())
    assert one(spark, T.ascii_tokens(F.col("s")), text) == expected


@settings(max_examples=12, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab C_1 ,é́Ω-")), max_size=30))
def test_cleaning_is_idempotent(spark, text):
    once = one(spark, T.join_tokens(T.drop_words(T.unicode_tokens(F.col("s")), STOP)), text)
    twice = one(spark, T.join_tokens(T.drop_words(T.unicode_tokens(F.col("s")), STOP)), once)
    assert once == twice


@pytest.mark.parametrize("raw,expected", [
    ("12.80%", 12.8), ("7.15GiB", 7.15), ("1.30 GiB", 1.3), ("543.53%", 543.53), ("n/a", None), (None, None),
])
def test_leading_decimal(spark, raw, expected):
    assert one(spark, N.leading_decimal(F.col("s")), raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("0:02:00.250000", 120.25), ("11:30:07", 41407.0), ("1 day, 0:00:01", 86401.0),
    ("2 days, 4:39:43.237943", 2 * 86400 + 4 * 3600 + 39 * 60 + 43.237943), ("soon", None),
])
def test_duration_seconds(spark, raw, expected):
    got = one(spark, N.duration_seconds(F.col("s")), raw)
    assert (got is None and expected is None) or abs(got - expected) < 1e-6


@pytest.mark.parametrize("word,expected", [
    ("running", "run"), ("queries", "queri"), ("generously", "generous"), ("skies", "sky"), ("caresses", "caress"),
    ("ponies", "poni"), ("ties", "tie"), ("hopping", "hop"), ("filing", "file"), ("relational", "relat"),
    ("conditional", "condit"), ("sensibiliti", "sensibl"), ("formative", "format"), ("adjustment", "adjust"),
    ("adoption", "adopt"), ("controll", "control"), ("generation", "generat"), ("communication", "communic"),
    ("dying", "die"), ("news", "news"), ("innings", "inning"), ("succeeding", "succeed"), ("123", "123"),
    ("x_1", "x_1"), ("flying", "fli"), ("boys", "boy"), ("easily", "easili"), ("databases", "databas"),
])
def test_stem(word, expected):
    assert stem(word) == expected


def test_stem_column_keeps_length(spark):
    from qualis.functions.stemmer import stem_tokens
    got = one(spark, stem_tokens(F.col("t")), ["running", "queries", "running"], "t array<string>")
    assert got == ["run", "queri", "run"]


def test_stem_column_keeps_nulls_and_empty_lists(spark):
    from qualis.functions.stemmer import stem_tokens
    lists = [["running", "a"], None, [], ["boys", "running"]]
    rows = spark.createDataFrame(list(enumerate(lists)), "i int, t array<string>").coalesce(1)
    got = [r[1] for r in rows.select("i", stem_tokens(F.col("t"))).orderBy("i").collect()]
    assert got == [["run", "a"], None, [], ["boy", "run"]]

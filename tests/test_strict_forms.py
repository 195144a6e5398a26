"""Values that look right at first sight: stray text, impossible seconds, other time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescast.functions.columns import parse_order_time, plain_integer_text
from salescast.operators import metrics, orders
from salescast.operators.text import extract_reply_text, parse_json


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text", ["2024-01-01 10:00:60", "2024-01-01 10:00:00\n", "2024-01-01\n"])
def test_unreadable_times(spark, text):
    assert one(spark, text, parse_order_time) is None


def test_digits_with_a_line_break_are_no_number(spark):
    assert one(spark, "12\n", lambda v: v.rlike(plain_integer_text())) is False


@pytest.mark.parametrize("text", ['{"score": 5} and also {"score": 9}', '{"a": 1}, {"b": 2}', '{"a": 1}] x {}', "{}x"])
def test_text_after_a_json_value(spark, text):
    assert one(spark, text, lambda v: parse_json(v).isNull()) is True


def test_loose_reply_keeps_line_breaks(spark):
    assert one(spark, 'broken "text": "one\ntwo\\nthree" more', extract_reply_text) == "one\ntwo\nthree"


def test_period_does_not_follow_the_session_time_zone(spark):
    rows = [("2022-12-31 22:00:00",), ("2023-01-01 00:00:00",), ("2024-12-31 23:30:00",), ("2025-01-01 00:00:00",)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = spark.createDataFrame(rows, "t string").select("t", F.col("t").cast("timestamp_ntz").alias("order_time"))
        kept = orders.order_lines_in_period(lines, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
        assert sorted(r.t for r in kept.collect()) == ["2023-01-01 00:00:00", "2024-12-31 23:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("partitions", ["2", "8", "200"])
def test_auc_with_many_scores_does_not_depend_on_partitions(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        n = 400_000
        # The label is 1 for every third score in the lower half and for two of three in the upper.
        rows = spark.range(n).select(F.lit("m").alias("g"), (F.col("id") / n).alias("p"), F.when((F.col("id") % 3 == 0) != (F.col("id") >= n // 2), 1).otherwise(0).alias("y"))
        labels = [int((i % 3 == 0) != (i >= n // 2)) for i in range(n)]
        positives = sum(labels)
        ranks = sum(i + 1 for i, y in enumerate(labels) if y)
        expected = (ranks - positives * (positives + 1) / 2) / (positives * (n - positives))
        assert metrics.roc_auc(rows, "g", "p", "y").first().roc_auc == pytest.approx(expected, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

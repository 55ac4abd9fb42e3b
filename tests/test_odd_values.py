"""Odd values in single records. All records here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from rarecast.functions.parse import FULL_TIME_PATTERN, parse_date, to_number
from rarecast.operators import evaluate as E
from rarecast.operators.cleaning import checked_weekday, known_speed
from rarecast.plans.sampling import approx_distinct_counts


def values(spark, texts, column):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    return [r.v for r in df.select("i", column.alias("v")).orderBy("i").collect()]


def test_numbers_and_unknown_speeds(spark):
    assert values(spark, ["5d", "5", " 6.5 ", "NaN", "1e2", None], to_number("x")) == [None, 5, 6.5, None, 100, None]
    assert values(spark, ["777.0", " 777", "60", "abc"], known_speed("x")) == [None, None, 60, None]


def test_time_and_date_are_whole_texts(spark):
    times = ["07:05:00.000000", "7:05:00.000000", "07:05:00.000000\n"]
    assert values(spark, times, F.col("x").rlike(FULL_TIME_PATTERN)) == [True, False, False]
    assert values(spark, ["2020-01-01\n"], parse_date("x")) == [None]


def test_missing_severity_fails_on_invalid_weekdays_too(spark):
    rows = spark.createDataFrame([("0", None), ("1", "2")], "day_of_week string, severity string")
    with pytest.raises(Exception, match="severity"):
        checked_weekday(rows, True).collect()
    assert checked_weekday(rows, False).count() == 1


def test_metrics_of_no_rows(spark):
    row = E.evaluate(spark.createDataFrame([], "label int, score double"), "label", "score", 0.5).first()
    assert (row["recall"], row["precision"], row["f1"]) == (0, 0, 0)


def test_distinct_sketch_is_exact_below_its_size(spark):
    df = spark.range(3000).select((F.col("id") % 1200).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    assert {r[0]: r[1] for r in approx_distinct_counts(df, ["a", "b"]).collect()} == {"a": 1200, "b": 0}

"""Tests for column expressions in edge cases where Spark built-ins behave differently."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import calendar, metrics, parsing, values


def evaluate(spark, data_type, inputs, expression):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_calendar_fields_use_monday_start_and_iso_week_numbers(spark):
    dates = [dt.date(2017, 1, 1), dt.date(2016, 1, 1), dt.date(2014, 12, 29)]
    actual = evaluate(
        spark, "date", dates, lambda x: F.array(*calendar.calendar_fields(x).values())
    )
    assert actual == [
        [2017, 1, 1, 6, 52, 1],
        [2016, 1, 1, 4, 53, 0],
        [2014, 12, 29, 0, 1, 0],
    ]


def test_clip_at_zero_preserves_nulls(spark):
    assert evaluate(spark, "double", [-2.0, None, 3.0], values.clip_at_zero) == [
        0,
        None,
        3,
    ]


def test_nulls_map_to_nan_label_and_zero_flag(spark):
    assert evaluate(spark, "int", [7, None], values.as_label) == ["7", "nan"]
    assert evaluate(spark, "boolean", [True, False, None], values.as_flag) == [1, 0, 0]


def test_integer_divide_is_exact_beyond_double_precision(spark):
    actual = evaluate(spark, "long", [2**62 + 3], lambda x: values.integer_divide(x, 2))
    assert actual == [2**61 + 1]


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select("id", F.lit(0.1).alias("constant"))
    assert df.agg(metrics.pearson("id", "constant")).first()[0] == (1000, None)
    assert df.agg(metrics.pearson("id", -F.col("id"))).first()[0][1] == pytest.approx(
        -1
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "2020-2-09",
        "2020-02",
        " 2020-02-09",
        "2020-02-09\n",
        "0000-01-01",
    ]
    actual = evaluate(spark, "string", ["2020-02-29", *invalid], parsing.parse_date)
    assert actual == [dt.date(2020, 2, 29)] + [None] * len(invalid)


def test_split_csv_line_handles_long_lines_without_stack_overflow(spark):
    lines = ['"' + 'a""' * 100_000 + '",b', '"a",' * 100_000, '"' + "a," * 100_000]
    sizes = evaluate(
        spark, "string", lines, lambda x: F.array_size(parsing.split_csv_line(x))
    )
    assert sizes == [2, 100_001, None]

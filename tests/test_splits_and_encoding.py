"""Tests that holdout splits are exact and encodings are fitted on training rows only."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from shelfcast.operators import labels, splits
from shelfcast.plans.features.queries import random_holdout
from tests.awkward import day


def make_dates_df(spark, day_offsets):
    return spark.createDataFrame(
        [(day(offset),) for offset in day_offsets], "date date"
    )


def held_out(split_df):
    return {row.id for row in split_df.where("is_holdout").select("id").collect()}


def test_time_split_cutoff_is_row_weighted_quantile(spark):
    summary = splits.describe_time_split(
        make_dates_df(spark, [0] * 7 + [1, 2, 3])
    ).first()
    assert summary.cutoff_day % 1 == pytest.approx(0.2)
    assert summary[1:] == (8, 2, day(1), day(2))


def test_single_date_is_not_split(spark):
    assert splits.describe_time_split(make_dates_df(spark, [4] * 5)).first()[1:] == (
        5,
        0,
        day(4),
        None,
    )


def test_holdout_size_is_rounded_up(spark):
    df = spark.range(11)
    assert held_out(splits.with_ordered_holdout(df, ["id"])) == {8, 9, 10}
    assert len(held_out(splits.with_random_holdout(df))) == 4
    assert held_out(splits.with_random_holdout(df.limit(0))) == set()
    assert len(held_out(splits.with_random_holdout(df, Fraction(1)))) == 11


def test_random_holdout_depends_on_seed_but_not_order_or_partitioning(spark):
    df = spark.range(2**40, 2**40 + 30_001)
    ids = held_out(splits.with_random_holdout(df))
    assert len(ids) == 9001
    assert (
        held_out(splits.with_random_holdout(df.orderBy(F.desc("id")).repartition(5)))
        == ids
    )
    overlap = ids & held_out(splits.with_random_holdout(df, seed=58))
    assert len(overlap) / len(ids) == pytest.approx(0.3, abs=0.03)


def test_random_holdout_is_balanced_across_stores_families_and_dates(spark, sample_dir):
    split_pdf = random_holdout(spark, sample_dir).toArrow().to_pandas()
    assert split_pdf.is_holdout.sum() == math.ceil(Fraction(3, 10) * len(split_pdf))
    for column in ("store_nbr", "family", "date"):
        groups = (
            split_pdf.groupby(column)
            .is_holdout.agg(["mean", "size"])
            .query("size >= 100")
        )
        assert ((groups["mean"] - 0.3).abs() <= 3 / groups["size"] ** 0.5).all()


def test_labels_are_encoded_in_code_point_order_and_can_be_decoded(spark):
    words = ["b", "Z", None, "10", "2", "new"]
    df = spark.createDataFrame(enumerate(words), "n int, word string")
    dictionary = labels.fit_label_encoding(df.where("n < 5"))
    encoded = labels.encode_labels(df, dictionary)
    assert [row.word for row in sorted(encoded.collect())] == [
        3,
        2,
        4,
        0,
        1,
        labels.UNKNOWN_CODE,
    ]
    decoded = sorted(labels.decode_labels(encoded, dictionary, "word").collect())
    assert [row.word for row in decoded] == ["b", "Z", "nan", "10", "2", None]


def test_ordered_split_sorts_only_boundary_rows(spark, crowded):
    df = spark.range(1003).selectExpr("nullif(id % 21, 3) AS store", "id div 42 AS day")
    train_df, holdout_df = splits.split_in_order(df, ["store", "day"])
    sorted_rows = df.orderBy("store", "day").collect()
    assert train_df.orderBy("store", "day").collect() == sorted_rows[:802]
    assert holdout_df.orderBy("store", "day").collect() == sorted_rows[802:]
    assert spark.read.parquet(*holdout_df.inputFiles()).count() < 110

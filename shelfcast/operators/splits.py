"""Exact train/validation and holdout splits."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import with_row_numbers_by_range
from shelfcast.operators.skew import max_group_rows
from shelfcast.sources.scratch import materialize

TRAINING_FRACTION = 0.8
NO_TRAINING_ROWS_MESSAGE = "There are no training rows to learn from."

_HASH_BITS = 64
_BITS_PER_PASS = 12
_FINAL_PASS_ROWS = 10_000
_BOUNDARY_FRACTION = 0.001


def _count_rows_per_date(df: DataFrame) -> DataFrame:
    return df.groupBy("date").agg(F.count("*").alias("n_rows"))


def _compute_cutoff(date_counts: DataFrame, fraction: float) -> DataFrame:
    """Compute the interpolated date quantile in epoch days, weighted by row count per date."""
    return date_counts.agg(F.percentile(F.unix_date("date"), fraction, F.col("n_rows")))


def is_after_cutoff(
    date_counts: DataFrame, train_fraction: float = TRAINING_FRACTION
) -> Column:
    """Return a predicate for ``date`` being after the cutoff, given ``n_rows`` per date.

    The cutoff is a literal date, so scans can skip files on the other side of the split.
    """
    (cutoff,) = _compute_cutoff(date_counts, train_fraction).first()
    return F.col("date") > F.date_from_unix_date(
        F.floor(F.lit(cutoff).cast("double")).cast("int")
    )


def with_time_split(
    df: DataFrame, train_fraction: float = TRAINING_FRACTION
) -> DataFrame:
    """Add ``is_validation``, true after the given date quantile. No date spans both splits."""
    return df.withColumn(
        "is_validation", is_after_cutoff(_count_rows_per_date(df), train_fraction)
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows on or before the cutoff of :func:`with_time_split`."""
    return df.filter(~F.col("is_validation"))


def validation_rows(df: DataFrame) -> DataFrame:
    """Return the rows after the cutoff of :func:`with_time_split`."""
    return df.filter(F.col("is_validation"))


def require_rows(train_df: DataFrame) -> None:
    """Raise ``ValueError`` if the training set is empty."""
    if train_df.isEmpty():
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)


def describe_time_split(
    df: DataFrame, train_fraction: float = TRAINING_FRACTION
) -> DataFrame:
    """Return one row with the cutoff and each split's row count and boundary date.

    Empty input produces an empty result.
    """
    # Materialize the counts: they are read twice, and the input may be expensive to recompute.
    date_counts = materialize(_count_rows_per_date(df))
    is_train = F.unix_date("date") <= F.col("cutoff_day")
    return (
        date_counts.withColumn(
            "cutoff_day", _compute_cutoff(date_counts, train_fraction).scalar()
        )
        .groupBy("cutoff_day")
        .agg(
            F.sum(F.when(is_train, F.col("n_rows")).otherwise(0)).alias("n_train"),
            F.sum(F.when(~is_train, F.col("n_rows")).otherwise(0)).alias(
                "n_validation"
            ),
            F.max(F.when(is_train, F.col("date"))).alias("last_train_date"),
            F.min(F.when(~is_train, F.col("date"))).alias("first_validation_date"),
        )
    )


def with_ordered_holdout(
    df: DataFrame, order_by: Sequence[str], fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Add each row's ``position`` by ``order_by``, and ``is_holdout`` for the last ``fraction``.

    The holdout size is rounded up. The input is scanned more than once.
    """
    n_rows = df.count()
    n_train = n_rows - math.ceil(n_rows * fraction)
    return with_row_numbers_by_range(df, (), order_by).withColumn(
        "is_holdout", F.col("position") > n_train
    )


def split_in_order(
    df: DataFrame, order_by: Sequence[str], fraction: Fraction = Fraction(1, 5)
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets of :func:`with_ordered_holdout`, without positions.

    The first ``order_by`` column must be numeric. Its approximate quantiles bracket the split
    boundary, an exact count verifies the bounds, and only the rows between them are sorted.
    """
    n_rows, sort_key = df.count(), F.col(order_by[0])
    n_holdout = math.ceil(n_rows * fraction)
    is_before = F.lit(False)
    is_after = F.lit(False)
    n_before = 0
    if n_rows > max_group_rows(df.sparkSession):
        quantiles = [
            max(0.0, 1 - fraction - _BOUNDARY_FRACTION),
            min(1.0, 1 - fraction + _BOUNDARY_FRACTION),
        ]
        low, high = df.agg(F.percentile_approx(sort_key, quantiles)).first()[0] or (
            0,
            0,
        )
        predicates = sort_key.isNull() | (sort_key < low), sort_key.isNotNull() & (
            sort_key > high
        )
        n_low, n_high = df.agg(*map(F.count_if, predicates)).first()
        if n_low <= n_rows - n_holdout and n_high <= n_holdout:
            (is_before, is_after), n_before = predicates, n_low
    boundary_df = with_row_numbers_by_range(
        df.filter(~is_before & ~is_after), (), order_by, "_position"
    )
    is_holdout = F.col("_position") > n_rows - n_holdout - n_before
    return (
        df.filter(is_before).union(boundary_df.filter(~is_holdout).drop("_position")),
        df.filter(is_after).union(boundary_df.filter(is_holdout).drop("_position")),
    )


def with_random_holdout(
    df: DataFrame, fraction: Fraction = Fraction(3, 10), seed: int = 57
) -> DataFrame:
    """Add ``is_holdout``, true for exactly ``fraction`` of the rows, rounded up.

    The rows with the smallest seeded hashes of their unique ``id`` are held out. The hash is
    one-to-one on 64-bit integers, so there are no ties, and it is independent of row order and
    partitioning. Only the hash threshold is computed, so the input rows are not shuffled.
    """
    id_hash = F.xxhash64(F.lit(seed), F.col("id"))
    n_rows = df.count()
    n_holdout = math.ceil(n_rows * fraction)
    if n_holdout == 0:
        return df.withColumn("is_holdout", F.lit(False))
    return df.withColumn(
        "is_holdout", id_hash <= _nth_smallest(df, n_rows, id_hash, n_holdout)
    )


def _nth_smallest(df: DataFrame, n_rows: int, id_hash: Column, rank: int) -> int:
    """Return the hash at the given 1-based rank, using radix selection.

    Each pass counts rows by a longer bit prefix and keeps the bucket that contains the rank.
    """
    shift = _HASH_BITS
    while n_rows > _FINAL_PASS_ROWS and shift >= _BITS_PER_PASS:
        shift -= _BITS_PER_PASS
        leading_bits = F.shiftright(id_hash, shift)
        for bucket, n_rows in sorted(df.groupBy(leading_bits).count().collect()):
            if rank <= n_rows:
                df = df.filter(leading_bits == bucket)
                break
            rank -= n_rows
    smallest_hashes = df.select(id_hash.alias("draw")).orderBy("draw").limit(rank)
    return smallest_hashes.agg(F.max("draw")).first()[0]

"""Exact row numbers and trailing windows, including for skewed groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName, integer_divide
from shelfcast.operators.skew import Crowding, max_group_rows
from shelfcast.sources import files
from shelfcast.sources.scratch import materialize, new_scratch_path

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    max_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group.

    The input is read more than once, so materialize it first if it is expensive to compute.
    Skew detection is skipped if ``max_rows``, a known upper bound on the row count, is small.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_small = max_rows is not None and max_rows <= max_group_rows(df.sparkSession)
    return (Crowding(None) if is_small else Crowding.measure(df, keys)).apply(
        df,
        ordinary=lambda subset: subset.withColumn(
            output_col, F.row_number().over(window).cast("long")
        ),
        crowded=lambda subset: with_row_numbers_by_range(
            subset, keys, order_by, output_col
        ),
    )


def with_ranks(
    agg_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based int rank to aggregated rows, evaluating the aggregation only once.

    The rows are distinct, so the stored size in bytes serves as an upper bound on the row count.
    """
    path = new_scratch_path(agg_df.sparkSession, "table")
    materialized = files.write_table(agg_df, path)
    ranked = with_row_numbers(
        materialized,
        keys,
        order_by,
        output_col,
        files.get_size_bytes(agg_df.sparkSession, path),
    )
    return ranked.withColumn(output_col, F.col(output_col).cast("int"))


def with_row_numbers_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
) -> DataFrame:
    """Add 1-based row numbers within large groups using a distributed sort.

    Rows are numbered per range partition, then offset by the sizes of the preceding partitions.
    The sorted rows are materialized because Spark resamples range boundaries on each evaluation.
    """
    # Salt with the source partition ID so that tied rows do not all land in one range partition.
    salted = df.withColumn("_range", F.spark_partition_id())
    sorted_df = salted.repartitionByRange(
        *keys, *order_by, "_range"
    ).sortWithinPartitions(*keys, *order_by)
    return _number_by_partition_offsets(sorted_df.drop("_range"), keys, output_col)


def with_scan_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 0-based index in scan order, without shuffling the rows."""
    return _number_by_partition_offsets(df, (), output_col).withColumn(
        output_col, F.col(output_col) - 1
    )


def _number_by_partition_offsets(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(id_cols), compact=True)
    cumulative_size = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = F.struct(*keys, "_range")
    offsets = materialize(
        indexed.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(
            join_key.alias("_place"),
            (cumulative_size - F.col("_last")).alias("_offset"),
        )
    )
    row_number = (F.col("_serial") + F.col("_offset")).alias(output_col)
    return indexed.join(offsets, join_key == F.col("_place")).select(
        *df.columns, row_number
    )


def with_trailing_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    lookback: int,
    build_columns: WindowColumns,
    skew: Crowding | None = None,
) -> DataFrame:
    """Add window columns that depend on at most ``lookback`` preceding rows within a group.

    Non-skewed groups need one shuffle and one sort. Skewed groups are split into blocks, each
    overlapping the previous one by ``lookback`` rows. Pass ``skew`` when the same skewed groups
    can be detected from a table that is cheaper to compute than ``df``.
    """
    skew = skew or Crowding.measure(df, keys)

    def apply_per_group(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return skew.spread(subset, keys).withColumns(build_columns(window))

    def apply_per_block(subset: DataFrame) -> DataFrame:
        block_size = max(max_group_rows(subset.sparkSession), lookback)
        primary_block = integer_divide("_position", block_size)
        overlap_block = integer_divide(F.col("_position") + lookback, block_size)
        return (
            with_row_numbers_by_range(subset, keys, order_by, "_position")
            .withColumn("_block", F.explode(F.sequence(primary_block, overlap_block)))
            .withColumns(
                build_columns(Window.partitionBy(*keys, "_block").orderBy("_position"))
            )
            .filter(F.col("_block") == primary_block)
            .drop("_position", "_block")
        )

    return skew.apply(df, apply_per_group, apply_per_block)

"""Numeric distributions: histograms, quantiles and drift between two samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import is_finite
from shelfcast.operators.reshape import unpivot

_BANDS_PER_DOUBLING = 64
_MIN_EXPONENT = -1075


def histogram(df: DataFrame, col_name: str, n_bins: int = 50) -> DataFrame:
    """Count a column's finite values in equal-width bins, including empty bins.

    Bins include their lower edge, and the last bin also includes the maximum. A constant column
    uses a range of its value plus or minus 0.5. The result is empty if there are no finite values.
    """
    finite_df = df.filter(is_finite(col_name))
    low, high = finite_df.agg(F.min(col_name), F.max(col_name)).first()
    if low is None:
        schema = "bin int, lower_edge double, upper_edge double, n_rows bigint"
        return df.sparkSession.createDataFrame([], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + i * (high - low) / n_bins for i in range(n_bins)] + [float(high)]
    counts_df = finite_df.groupBy(
        _find_bin(F.col(col_name), edges, 0, n_bins).alias("bin")
    ).count()
    bins_df = df.sparkSession.range(n_bins, numPartitions=1).select(
        F.col("id").cast("int").alias("bin")
    )
    edge_array = F.lit(edges)
    return bins_df.join(counts_df, "bin", "left").select(
        "bin",
        edge_array[F.col("bin")].alias("lower_edge"),
        edge_array[F.col("bin") + 1].alias("upper_edge"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
    )


def _find_bin(value: Column, edges: Sequence[float], start: int, stop: int) -> Column:
    """Find the bin by binary search. Dividing by the bin width would misassign edge values."""
    if stop - start == 1:
        return F.lit(start)
    mid = (start + stop) // 2
    left = _find_bin(value, edges, start, mid)
    right = _find_bin(value, edges, mid, stop)
    return F.when(value < edges[mid], left).otherwise(right)


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], col_name: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an observed value per group and ``percent``, with a rank error of at most 0.05%."""
    quantiles = F.percentile_approx(
        col_name, [percent / 100 for percent in percentiles], 2000
    )
    quantiles_df = (
        df.dropna(subset=col_name)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
    )
    return quantiles_df.select(*keys, "n_values", F.posexplode("quantiles")).select(
        *keys,
        F.lit(list(percentiles))[F.col("pos")].alias("percent"),
        "n_values",
        F.col("col").alias(f"approx_{col_name}"),
    )


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], is_later: Column
) -> DataFrame:
    """Compute exact cumulative counts of ``value`` for each group's earlier and later samples.

    Returns one row per group and distinct value. ``n_earlier`` and ``n_later`` count rows with
    that value, ``upto_*`` count rows at or below it, and ``all_*`` are the group totals.

    Rows are aggregated by value, then bucketed into logarithmic bands about 1% wide. Bands are
    summed separately, so a window partition holds only one band of a group, or its band totals.
    """
    samples = {"earlier": ~is_later, "later": is_later}
    magnitude = F.rint((F.log2(F.abs("value")) - _MIN_EXPONENT) * _BANDS_PER_DOUBLING)
    counts_df = (
        df.groupBy(*keys, "value")
        .agg(
            *[F.count_if(predicate).alias(f"n_{s}") for s, predicate in samples.items()]
        )
        .withColumn("band", F.coalesce(F.signum("value") * magnitude, F.lit(0.0)))
    )
    group_window = Window.partitionBy(*keys).orderBy("band")
    lower_bands = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands_df = counts_df.groupBy(*keys, "band").agg(
        *[F.sum(f"n_{s}").alias(s) for s in samples]
    )
    offsets_df = bands_df.select(
        *keys,
        "band",
        *[F.zeroifnull(F.sum(s).over(lower_bands)).alias(f"upto_{s}") for s in samples],
        *[F.sum(s).over(all_bands).alias(f"all_{s}") for s in samples],
    )
    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    return counts_df.join(offsets_df, [*keys, "band"]).withColumns(
        {
            f"upto_{s}": F.col(f"upto_{s}") + F.sum(f"n_{s}").over(band_window)
            for s in samples
        }
    )


def measure_drift(
    df: DataFrame, keys: Sequence[str], col_names: Sequence[str]
) -> DataFrame:
    """Measure column drift between training and validation rows, for groups that have both.

    ``max_share_gap`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    columns = {name: F.col(name).cast("double") for name in col_names}
    long_df = unpivot(df, [*keys, "is_validation"], columns, "column_name", "value")
    counts_df = cumulative_counts(
        long_df, [*keys, "column_name"], F.col("is_validation")
    )

    def mean(sample: str) -> Column:
        frequency = F.col(f"n_{sample}")
        return F.sum(F.when(frequency > 0, F.col("value") * frequency)) / F.sum(
            frequency
        )

    def ecdf(sample: str) -> Column:
        return F.col(f"upto_{sample}") / F.col(f"all_{sample}")

    return (
        counts_df.filter((F.col("all_earlier") > 0) & (F.col("all_later") > 0))
        .groupBy(*keys, "column_name")
        .agg(
            F.sum("n_earlier").alias("n_train"),
            F.sum("n_later").alias("n_validation"),
            mean("earlier").alias("train_mean"),
            mean("later").alias("validation_mean"),
            F.max(F.abs(ecdf("earlier") - ecdf("later"))).alias("max_share_gap"),
        )
    )

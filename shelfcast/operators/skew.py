"""Data skew detection for window operations.

Spark splits skewed joins automatically, but a window partition always runs in a single task.
Window-based operators therefore measure group sizes first and route skewed groups to a slower
path that distributes them across many tasks. Both paths produce the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_ROWS_SETTING = "spark.shelfcast.maxGroupRows"
_DEFAULT_GROUP_ROWS = 250_000
TASK_ROWS_SETTING = "spark.shelfcast.sortedRowsPerTask"
_DEFAULT_TASK_ROWS = 1_000_000
_MIN_BUCKETS = 4096

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return how many rows of one group a task may process beyond an even share of the data."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a lookup table with at most :func:`max_group_rows` rows.

    Triggers a count unless ``n_rows`` is given. Without the hint, Spark shuffles the entire other
    side of the join once the lookup table's files exceed the auto-broadcast threshold.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= max_group_rows(df.sparkSession) else df


@dataclass(frozen=True)
class Crowding:
    """Skew statistics for a set of grouping keys.

    ``condition`` is a predicate on the key columns that matches every skewed group, or None if
    there is no skew. ``n_rows`` is the total row count across all groups, if measured.
    """

    condition: Column | None
    n_rows: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> "Crowding":
        """Detect skew by counting rows per hash bucket, in one scan of the key columns.

        The bucket count is independent of the data, which bounds the size of the shuffle and of
        the collected counts. Without keys, the whole DataFrame is one group. If ``weight`` is
        given, that column is summed instead of counting rows.
        """
        spark = df.sparkSession
        n_buckets = max(
            _MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        bucket = F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(n_buckets))
        size_expr = F.sum(weight) if weight else F.count("*")
        bucket_sizes = dict(df.groupBy(bucket.alias("bucket")).agg(size_expr).collect())
        n_rows = sum(bucket_sizes.values())
        threshold = max_group_rows(spark) + 2 * n_rows // n_buckets
        skewed_buckets = [
            bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
        ]
        return cls(bucket.isin(skewed_buckets) if skewed_buckets else None, n_rows)

    def spread(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by the keys so that the measured rows can be sorted without spilling.

        Spark sizes partitions by compressed bytes and never exceeds the session's shuffle
        partition count. A window or join on the keys reuses this shuffle. Small inputs are
        returned unchanged.
        """
        n_tasks = self.n_tasks(df.sparkSession)
        return df.repartition(n_tasks, *keys) if keys and n_tasks else df

    def n_tasks(self, spark: SparkSession) -> int:
        """Return the partition count for :meth:`spread`, or 0 to leave partitioning to Spark."""
        n_tasks = self.n_rows // int(
            spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))
        )
        return n_tasks if n_tasks > spark.sparkContext.defaultParallelism else 0

    def apply(
        self, df: DataFrame, ordinary: Transform, crowded: Transform
    ) -> DataFrame:
        """Apply ``crowded`` to skewed groups and ``ordinary`` to the rest; union the results."""
        if self.condition is None:
            return ordinary(df)
        non_skewed = ordinary(df.filter(~self.condition))
        return non_skewed.unionByName(crowded(df.filter(self.condition)))

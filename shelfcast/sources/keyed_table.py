"""A partitioned, merge-on-read Parquet table with one row per key.

A merge writes only the changed rows, as a new version of an :class:`Output`. Each version's
manifest lists the layers of every partition: a snapshot and the change sets that follow it. Lookups
prune partitions by key, and a partition is compacted only when it has too many change sets.
"""

from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.outputs import Output

# Optional boolean tombstone column for merges: true deletes the row's key from the table.
REMOVED = "_removed"

_VERSION = "_version"
_PARTITION_COLUMN = "part"
# Approximate number of months of history that a table's partitions are spread across.
_MONTHS = 32

# Snapshots larger than this many bytes are pre-filtered with a Bloom filter before key joins.
BLOOM_FILTER_THRESHOLD_SETTING = "spark.shelfcast.siftedTableBytes"
_DEFAULT_BLOOM_FILTER_THRESHOLD_BYTES = 32 * 2**20
_FILTER_SIDE = 1024

KeyFilter = Callable[[DataFrame], DataFrame]


def _get_task_count(spark: SparkSession, min_tasks: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_tasks)


def partition_by_bucket(
    spark: SparkSession, key: str, tasks_per_bucket: int = 1, min_tasks: int = 0
) -> str:
    """Return SQL that hashes a key into one bucket per ``tasks_per_bucket`` shuffle partitions."""
    return f"string(pmod(xxhash64({key}), {max(1, _get_task_count(spark, min_tasks) // tasks_per_bucket)}))"


def partition_by_month_and_store(spark: SparkSession, min_tasks: int = 0) -> str:
    """Return a partition expression for date/store lookups where most updates hit recent dates."""
    bucket = partition_by_bucket(spark, "store_nbr", _MONTHS, min_tasks)
    return f"concat_ws('-', year(date), month(date), {bucket})"


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches and definite non-matches without shuffling them.

    The Bloom filter is built from the keys as a table of up to about a million 64-bit words. Each
    value of the first key maps to a single block, so a few high-volume days cannot saturate the
    whole filter.
    """
    key_cols = [
        F.col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns
    ]

    def hash_index(seed: int, values: list[Column], size: int) -> Column:
        return F.pmod(F.hash(F.lit(seed), *values), F.lit(size))

    word_index = hash_index(0, key_cols[:1], _FILTER_SIDE) * _FILTER_SIDE + hash_index(
        1, key_cols, _FILTER_SIDE
    )
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, hash_index(seed, key_cols, 64))
        for seed in (2, 3)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    # Spark would push the exact join below an outer join, but keeps it above a semi join.
    return tuple(
        rows.join(F.broadcast(bloom_df), may_match, how) for how in ("semi", "anti")
    )


class KeyedTable:
    """A persisted table whose ``keys`` form a unique, non-null primary key.

    ``partitioning`` is a SQL expression over the keys that gives a row's partition, by default a
    hash of the first key. It is stored on the first write and ignored for an existing table.
    Writes use the session's shuffle partition count or ``min_tasks``, whichever is greater.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partitioning: str | None = None,
        max_change_sets: int = 8,
        min_tasks: int = 0,
    ) -> None:
        self._spark = spark
        self._output = Output(spark, folder)
        self._keys = list(keys)
        self._wanted_partitioning = partitioning or partition_by_bucket(
            spark, self._keys[0]
        )
        self._max_change_sets = max_change_sets
        self._min_tasks = min_tasks

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._output.exists()

    def partitions(self) -> set[str]:
        """Return the names of the partitions that have been written."""
        return set(self._manifest()["layers"]) if self.exists() else set()

    def read(
        self, matching: DataFrame | None = None, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Read the current table version. Later merges do not affect the returned DataFrame.

        ``matching`` must contain the key columns used for partitioning and may include other keys.
        Only matching partitions are scanned, and unmatched rows are dropped before the layers are
        merged. ``key_filter`` replaces that row filter and must depend only on key columns.
        """
        if matching is None:
            return self._read(self._manifest()["layers"])

        partition_rows = (
            matching.select(F.expr(self._partitioning)).distinct().collect()
        )
        partitions = [name for (name,) in partition_rows]

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if self._is_large(partitions):
                rows, _ = _split_by_bloom_filter(rows, matching)
            return rows.join(matching, matching.columns, "left_semi")

        return self._read(partitions, key_filter or filter_by_keys)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        ordering_col: str | None = None,
    ) -> None:
        """Atomically overwrite the whole table, or only the given partitions, with ``rows``.

        If ``ordering_col`` is set, deduplicate by key, keeping the row with the highest value in
        that column, then drop the column. This adds no shuffle beyond the repartition.
        """
        layers, rows = {}, self._arrange(rows)
        if partitions is not None and self.exists():
            layers = self._manifest()["layers"]
            layers = {name: layers[name] for name in layers.keys() - set(partitions)}
        if ordering_col:
            window = Window.partitionBy(_PARTITION_COLUMN, *self._keys).orderBy(
                F.desc(ordering_col)
            )
            rows = rows.withColumn(ordering_col, F.row_number().over(window))
            rows = rows.filter(F.col(ordering_col) == 1).drop(ordering_col)
        self._write(rows.withColumn(REMOVED, F.lit(False)), layers)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert or delete one row per key. The operation is idempotent."""
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        if not self.exists():
            self.replace(changes_df.filter(~F.col(REMOVED)))
            return
        manifest = self._manifest()
        columns = StructType.fromJson(manifest["schema"]).names
        layers = self._write(
            self._arrange(changes_df.select(*columns, REMOVED)), manifest["layers"]
        )
        if to_compact := [
            name for name in layers if len(layers[name]) - 1 > self._max_change_sets
        ]:
            self.replace(self._read(to_compact), to_compact)

    def _manifest(self) -> dict[str, Any]:
        return files.read_json(
            self._spark, f"{self._output.current('stored table')}/manifest.json"
        )

    @cached_property
    def _partitioning(self) -> str:
        return (
            self._manifest()["partitioning"]
            if self.exists()
            else self._wanted_partitioning
        )

    def _is_large(self, partitions: Collection[str]) -> bool:
        """Return whether the partitions' snapshot versions are too big to shuffle for a lookup."""
        layers = self._manifest()["layers"]
        versions = {layers[name][0] for name in partitions if name in layers}
        size_bytes = sum(
            files.get_size_bytes(self._spark, f"{self._output.folder}/{name}")
            for name in versions
        )
        return size_bytes > int(
            self._spark.conf.get(
                BLOOM_FILTER_THRESHOLD_SETTING,
                str(_DEFAULT_BLOOM_FILTER_THRESHOLD_BYTES),
            )
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        df = rows.withColumn(_PARTITION_COLUMN, F.expr(self._partitioning))
        return df.repartition(
            _get_task_count(self._spark, self._min_tasks), _PARTITION_COLUMN
        )

    def _write(
        self, rows: DataFrame, layers: dict[str, list[str]]
    ) -> dict[str, list[str]]:
        """Commit the rows as a new layer in their partitions and return all layers."""
        partitioning = self._partitioning
        schema = rows.drop(REMOVED, _PARTITION_COLUMN).schema.jsonValue()
        with self._output.publish() as folder:
            version = folder.rpartition("/")[2]
            versioned_df = rows.withColumn(_VERSION, F.lit(version))
            versioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{folder}/rows")
            for entry in files.list_names(self._spark, f"{folder}/rows"):
                if name := entry.partition(f"{_PARTITION_COLUMN}=")[2]:
                    layers.setdefault(name, []).append(version)
            manifest = {
                "partitioning": partitioning,
                "schema": schema,
                "layers": layers,
            }
            files.write_json(self._spark, f"{folder}/manifest.json", manifest)
        return layers

    def _read(
        self, partitions: Collection[str], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        manifest = self._manifest()
        columns = StructType.fromJson(manifest["schema"]).names
        schema = StructType.fromJson(manifest["schema"])
        schema.add(REMOVED, "boolean").add(_VERSION, "string")
        snapshot_paths, change_set_paths = [], []
        for name in partitions:
            for layer_index, version in enumerate(manifest["layers"].get(name, ())):
                path = (
                    f"{self._output.folder}/{version}/rows/{_PARTITION_COLUMN}={name}"
                )
                (change_set_paths if layer_index else snapshot_paths).append(path)

        def scan(paths: list[str]) -> DataFrame:
            df = self._spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
            return key_filter(df) if key_filter else df

        df = scan(snapshot_paths)
        if change_set_paths:
            changes_df = scan(change_set_paths)
            changed_keys_df = changes_df.select(self._keys)
            if key_filter is None and self._is_large(partitions):
                candidates_df, unmatched_df = _split_by_bloom_filter(
                    df, changed_keys_df
                )
                unchanged_df = candidates_df.join(
                    changed_keys_df, self._keys, "left_anti"
                ).unionByName(unmatched_df)
            else:
                unchanged_df = df.join(changed_keys_df, self._keys, "left_anti")
            if any(len(manifest["layers"].get(name, ())) > 2 for name in partitions):
                latest_row = F.max_by(F.struct(*schema.names), _VERSION).alias("row")
                changes_df = (
                    changes_df.groupBy(self._keys).agg(latest_row).select("row.*")
                )
            df = unchanged_df.unionByName(changes_df)
        return df.filter(~F.col(REMOVED)).select(columns)

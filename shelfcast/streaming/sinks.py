"""Streaming sinks for exactly-once appends and upserts into keyed tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.sources.keyed_table import KeyedTable, partition_by_month_and_store
from shelfcast.sources.scratch import scratch_scope

# Late rows are never dropped, so keep state on disk unless the session overrides these settings.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningStream:
    """A handle to a started streaming query; ``table()`` reads its output so far."""

    query: StreamingQuery
    table: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.table()


@dataclass(frozen=True)
class Sink:
    """The output folder (tables and checkpoint) and trigger interval of a stream.

    With an ``interval`` such as '5 minutes', the stream runs indefinitely. Without one, it
    processes all available data and stops, which suits scheduled jobs.
    """

    folder: str
    interval: str | None = None

    def keyed_table(
        self, spark: SparkSession, keys: Sequence[str], name: str = "table"
    ) -> KeyedTable:
        """Return the stream's output table, or the auxiliary table called ``name``.

        If the keys start with date and store, the table is partitioned by month and store.
        Otherwise it is partitioned by its first key.
        """
        is_store_day_key = list(keys[:2]) == ["date", "store_nbr"]
        partitioning = partition_by_month_and_store(spark) if is_store_day_key else None
        return KeyedTable(spark, f"{self.folder}/{name}", keys, partitioning)

    def append(self, df: DataFrame) -> RunningStream:
        """Append each row to a Parquet table exactly once."""
        spark = df.sparkSession
        path = f"{self.folder}/table"
        query = self._start(
            spark, df.writeStream.format("parquet").option("path", path)
        )
        return RunningStream(query, lambda: spark.read.schema(df.schema).parquet(path))

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> RunningStream:
        """Upsert a streaming aggregate, writing only the groups updated by each micro-batch."""
        return self.maintain(
            aggregated_df, keys, aggregated_df.schema, lambda batch_df: batch_df
        )

    def maintain(
        self,
        df: DataFrame,
        keys: Sequence[str],
        schema: StructType,
        compute_changes: Callable[[DataFrame], DataFrame],
    ) -> RunningStream:
        """Merge ``compute_changes(batch_df)`` into a table with ``schema`` for each micro-batch.

        Spark replays interrupted batches, so ``compute_changes`` must be idempotent.
        """
        spark = df.sparkSession
        table = self.keyed_table(spark, keys)

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(spark):
                table.merge(compute_changes(batch_df))

        query = self._start(
            spark, df.writeStream.outputMode("update").foreachBatch(merge_batch)
        )
        return RunningStream(
            query,
            lambda: (
                table.read() if table.exists() else spark.createDataFrame([], schema)
            ),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        for key, value in _STATE_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.folder}/checkpoint"
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

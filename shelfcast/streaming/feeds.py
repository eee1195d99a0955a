"""Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import TABLE_SCHEMAS, as_ddl
from shelfcast.sources.tables import without_nans


def read_parquet_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(as_ddl(TABLE_SCHEMAS[table_name]))
    return without_nans(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    )

"""Helpers for reading corpus tables and selecting the held-out split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)

"""Temporary config overrides for the shared test SparkSession."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config for the block, then reset it to its default (not its previous value)."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)

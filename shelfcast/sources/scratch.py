"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A result that is read several times is written once as Parquet. Unlike a cache, it survives
executor loss, and the planner knows its size, so it can safely choose a broadcast join.
Materializing an aggregate also lets Spark apply skew join optimization when joining to it.

Each run creates its own scratch folder and deletes it on exit.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import resolve_hadoop_path, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_ENV_VAR = "SHELFCAST_SCRATCH_DIR"
_SCOPE_PROPERTY = "shelfcast.scratchScope"
_RUN_FOLDERS: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured on a cluster.

    In local mode, fall back to ``SHELFCAST_SCRATCH_DIR`` and then to the Spark SQL warehouse
    folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return os.environ.get(SCRATCH_ENV_VAR) or spark.conf.get("spark.sql.warehouse.dir")


def _generate_unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex}"


def _get_run_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _RUN_FOLDERS:
        folder = f"{get_shared_folder(spark)}/{_generate_unique_name('shelfcast')}"
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _RUN_FOLDERS[app_id] = folder
    return _RUN_FOLDERS[app_id]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under this run's scratch folder."""
    parent_folder = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _get_run_folder(spark)
    return f"{parent_folder}/{_generate_unique_name(purpose)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch folders created in the block by this thread and its child threads.

    DataFrames that read from those folders cannot be used afterwards.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = new_scratch_path(spark, "scope")
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint folder, if unset, so that long model fits can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{_get_run_folder(spark)}/lineage")


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads them back.

    ``compact`` uses stronger (zstd) compression. Use it for tables as large as the sales history,
    but not for the small side of a join, because Spark bases broadcast decisions on file size.
    """
    options = {"compression": "zstd"} if compact else {}
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"), **options)

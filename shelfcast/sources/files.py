"""File access through the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

import json
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a new file, failing if the path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write settings or scores as a new JSON file."""
    create_file(spark, path, json.dumps(record, indent=2, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by :func:`write_json`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return the path if it exists; otherwise raise a FileNotFoundError that names ``what``."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"Found no {what} at {path}. Run the job that saves it first."
        )
    return path

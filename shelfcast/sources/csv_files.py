"""Lossless reading and writing of UTF-8 CSV files with a header row."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.functions.parsing import parse_value
from shelfcast.functions.values import quoted_column
from shelfcast.operators.reshape import union_all
from shelfcast.sources import files
from shelfcast.sources.csv_records import is_well_quoted, read_lines, read_records
from shelfcast.sources.schemas import Schema, as_ddl, require_columns
from shelfcast.sources.scratch import materialize

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would make the parser drop NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files with headers, one file per partition."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_saved_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read numeric and date columns written by :func:`write_csv`, skipping layout detection."""
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    return reader.csv(path, as_ddl(schema))


class _CsvLayout(NamedTuple):
    """Properties that CSV files must share to be read together."""

    header: str
    has_breaks: bool
    has_breaks_and_splits: bool


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> dict[_CsvLayout, list[str]]:
    """Group files by header line and by whether they contain multiline values.

    A multiline value can only start on a line with an odd quote count. The scan for such lines
    runs in parallel, regardless of file size.
    """
    lines_df = read_lines(spark, [path])
    headers_df = (
        lines_df.filter((F.col("block") == 0) & (F.trim("line") != ""))
        .withColumn("serial", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(F.min_by("line", "serial"))
    )
    flags_df = lines_df.groupBy("file").agg(F.max("odd") > 0, F.max("block") > 0)
    groups = defaultdict(list)
    for file, header, is_multiline, has_splits in sorted(
        headers_df.join(flags_df, "file").collect()
    ):
        escaped_path = re.sub(r"[\[\]*?{}\\]", r"\\\g<0>", unquote(file))
        groups[_CsvLayout(header, is_multiline, is_multiline and has_splits)].append(
            escaped_path
        )
    return groups


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into columns, skipping each file's header and preserving file order."""
    headers_df = materialize(
        records_df.groupBy("file").agg(F.min("place").alias("place"))
    )
    body_df = records_df.join(headers_df, ["file", "place"], "left_anti").orderBy(
        "file", "place"
    )
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "mode": "FAILFAST"
    }
    return body_df.select(
        F.inline(F.array(F.from_csv("record", schema.toDDL(), options)))
    )


def _read_group(spark: SparkSession, layout: _CsvLayout, paths: list[str]) -> DataFrame:
    columns = [
        name or f"_c{i}" for i, name in enumerate(next(csv.reader([layout.header])))
    ]
    schema = StructType([StructField(name, StringType()) for name in columns])
    if layout.has_breaks_and_splits:
        records_df = read_records(spark, paths)
        if records_df.filter(~is_well_quoted(F.col("record"))).isEmpty():
            return _parse_records(records_df, schema)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=layout.has_breaks, mode="FAILFAST"
    )
    return reader.csv(paths, schema)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with all columns as strings. Empty fields become null.

    Column order may vary between files; only columns present in every file are returned.
    Large files are parsed in parallel, even with multiline values. Only an unpaired quote inside
    a field, as in ``12" pizza``, can force a sequential read.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Found no CSV file at {path}.")
    dfs = [
        _read_group(spark, *group)
        for group in _group_files_by_layout(spark, path).items()
    ]
    if not dfs:
        raise ValueError(f"{path} has no header line.")
    common_columns = [
        name for name in dfs[0].columns if all(name in df.columns for df in dfs)
    ]
    return union_all(
        df.select([quoted_column(name) for name in common_columns]) for df in dfs
    )


def cast_to_schema(raw_df: DataFrame, schema: Schema, path: str) -> DataFrame:
    """Select and cast the schema's columns from a table read as strings from ``path``.

    A missing column raises immediately. A malformed value fails the action that evaluates it.
    """
    require_columns(path, raw_df.columns, schema)
    return raw_df.select(
        [_cast_column(name, data_type, path) for name, data_type in schema.items()]
    )


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the schema's columns by header name, in any order, ignoring extra columns."""
    return cast_to_schema(read_csv_text(spark, path), schema, path)


def _cast_column(name: str, data_type: str, path: str) -> Column:
    raw_value = quoted_column(name)
    if data_type == "string":
        return raw_value
    error_msg = F.concat(
        F.lit(f"Malformed {data_type} in column {name} of {path}: "), raw_value
    )
    parsed_value = F.coalesce(
        parse_value(raw_value, data_type), F.raise_error(error_msg)
    )
    return F.when(raw_value.isNotNull(), parsed_value).alias(name)


@contextmanager
def plain_csv_errors() -> Iterator[None]:
    """Re-raise Spark errors for malformed CSV values or records as a one-line ValueError."""
    try:
        yield
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ValueError(error.getMessageParameters()["errorMessage"]) from error
    except Py4JJavaError as error:
        if "MALFORMED_CSV_RECORD" not in str(error):
            raise
        java_error = cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        raise ValueError(f"{java_error.getMessage()} {cause.getMessage()}") from error

"""Reassemble records in large CSV files whose quoted values contain line breaks.

Spark reads a multiline CSV file in a single task because a split might start inside a value.
However, the first and last lines of a multiline record each have an odd quote count, so a running
count of those lines lets each task find the record boundaries in its split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

# An RFC 4180 field: quoted with inner quotes doubled, or unquoted with no quotes or line breaks.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'


def read_lines(
    spark: SparkSession, paths: list[str], line_sep: str | None = None
) -> DataFrame:
    """Read each ``line`` with its ``file``, split start offset (``block``) and ``odd`` flag.

    ``odd`` is 1 if the line has an odd number of quotes and 0 otherwise.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return spark.read.text(paths, lineSep=line_sep).select(
        line.alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (quote_count % 2).alias("odd"),
    )


def is_well_quoted(record: Column) -> Column:
    """Return whether quotes only enclose whole fields, so the text is exactly one record."""
    return record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def _with_preceding_odd_quote_count(lines_df: DataFrame) -> DataFrame:
    """Add ``odd_before``, the number of preceding odd-quote lines in the file, across splits."""
    file_window = Window.partitionBy("file").orderBy("block")
    block_window = Window.partitionBy("file", "block").orderBy("serial")
    block_counts_df = materialize(
        lines_df.groupBy("file", "block")
        .agg(F.sum("odd").alias("odd"))
        .select(
            "file",
            "block",
            (F.sum("odd").over(file_window) - F.col("odd")).alias("earlier"),
        )
    )
    return (
        lines_df.withColumn("serial", F.monotonically_increasing_id())
        .join(block_counts_df, ["file", "block"])
        .withColumn(
            "odd_before",
            F.col("earlier") + F.sum("odd").over(block_window) - F.col("odd"),
        )
    )


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read and materialize each non-blank ``record`` with its ``file`` and position (``place``).

    Record boundaries are correct if every record passes :func:`is_well_quoted`.
    """
    lines_df = materialize(
        _with_preceding_odd_quote_count(read_lines(spark, paths, "\n"))
    )
    lines_df = lines_df.withColumn("place", F.struct("block", "serial"))
    is_single_line = (F.col("odd_before") % 2 == 0) & (F.col("odd") == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line")))
    multiline_df = (
        lines_df.filter(~is_single_line)
        .groupBy("file", F.shiftright("odd_before", 1))
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_lines["line"], "\n").alias("line"),
        )
    )
    columns = "file", "place", F.regexp_replace("line", r"\r\z", "").alias("record")
    records_df = (
        lines_df.filter(is_single_line)
        .select(*columns)
        .union(multiline_df.select(*columns))
    )
    return materialize(records_df.filter(F.trim("record") != ""))

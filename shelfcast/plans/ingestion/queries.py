"""Jobs that ingest data into tables. Each can be interrupted at any point and safely rerun."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shelfcast.operators.column_kinds import infer_kinds
from shelfcast.operators.profile import column_checksums
from shelfcast.operators.reshape import union_with_labels
from shelfcast.operators.skew import Crowding
from shelfcast.panel import SERIES_DAY_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources import uploads
from shelfcast.sources.csv_files import plain_csv_errors, read_csv_text
from shelfcast.sources.files import list_names, write_table
from shelfcast.sources.keyed_table import KeyedTable, partition_by_month_and_store
from shelfcast.sources.outputs import Output
from shelfcast.sources.schemas import DELIVERY_TABLES
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.tables import read_table, read_tables


def load_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a delivery of six CSV tables to typed Parquet and return checksums of the output.

    The tables are published together, and their directory can be used as other jobs' ``data_dir``.
    """
    reads = [
        partial(read_table, spark, data_dir, name, csv_only=True)
        for name in DELIVERY_TABLES
    ]
    source_dfs = run_concurrently(spark, reads)
    with plain_csv_errors(), Output.of_job(
        spark, output_dir, "tables"
    ).publish() as publish_dir:
        writes = [
            partial(write_table, df, f"{publish_dir}/{name}.parquet")
            for name, df in zip(DELIVERY_TABLES, source_dfs, strict=True)
        ]
        written_dfs = run_concurrently(spark, writes)
    return union_with_labels(
        dict(zip(DELIVERY_TABLES, map(column_checksums, written_dfs), strict=True))
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each ``<table>.csv`` in ``data_dir``, using all rows."""
    file_names = sorted(
        name for name in list_names(spark, data_dir) if name.endswith(".csv")
    )
    if not file_names:
        raise FileNotFoundError(f"Found no CSV tables in {data_dir}.")
    raw_dfs = run_concurrently(
        spark, [partial(read_csv_text, spark, f"{data_dir}/{n}") for n in file_names]
    )
    table_names = [name.removesuffix(".csv") for name in file_names]
    return union_with_labels(
        dict(zip(table_names, map(infer_kinds, raw_dfs), strict=True))
    )


def upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid lines from store uploads as sales, and quarantine the rest with a reason.

    Reloading a file replaces its existing rows in both tables.
    """
    output_dir = output_dir or new_scratch_path(spark, "uploads")
    lines = read_table(spark, data_dir, "upload_lines")
    parsed = materialize(uploads.parse_uploads(lines))
    is_valid = F.col("status") == "ok"
    key_cols = uploads.LINE_KEY
    outputs = {
        "uploaded_sales": parsed.filter(is_valid).select(
            *key_cols, *uploads.UPLOAD_COLUMNS
        ),
        "upload_quarantine": parsed.filter(~is_valid).select(
            *key_cols, "line_text", "status"
        ),
    }
    for name, df in outputs.items():
        uploads.replace_files(
            KeyedTable(spark, f"{output_dir}/{name}", key_cols), df, lines
        )
    return parsed.drop("line_text")

"""Parse store CSV uploads, which are stored as raw lines with a separate header per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import parsing
from shelfcast.sources.keyed_table import REMOVED, KeyedTable

LINE_KEY = ("file_id", "line_nbr")
UPLOAD_COLUMNS = ("date", "store_nbr", "family", "sales", "onpromotion")

_HEADER_LINE = 1


def _valid_headers(lines: DataFrame) -> DataFrame:
    """Return the column count and column positions for each file with a valid header.

    A header is valid if it contains every required column exactly once.
    """
    headers = lines.filter(F.col("line_nbr") == _HEADER_LINE).select(
        "file_id", F.transform("fields", parsing.unquote).alias("names")
    )
    required_names = F.filter("names", lambda name: name.isin(*UPLOAD_COLUMNS))
    valid_df = headers.filter(
        F.sort_array(required_names) == F.lit(sorted(UPLOAD_COLUMNS))
    )
    positions = {
        f"{name}_at": F.array_position("names", name).cast("int")
        for name in UPLOAD_COLUMNS
    }
    return valid_df.withColumns({"width": F.size("names"), **positions}).drop("names")


def _is_malformed(name: str) -> Column:
    return F.col(f"{name}_text").isNotNull() & F.col(name).isNull()


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a ``status`` and, if it is 'ok', typed values.

    Any other status identifies the first failed check: 'bad_header', 'bad_shape', 'bad_date',
    'bad_key' or 'bad_number'.
    """
    split_lines = (
        lines.withColumn("content", parsing.strip_bom_and_cr(F.col("line_text")))
        .filter(F.col("content") != "")
        .withColumn("fields", parsing.split_csv_line(F.col("content")))
    )
    data_lines = split_lines.filter(F.col("line_nbr") != _HEADER_LINE)
    raw_columns = {
        f"{name}_text": parsing.unquote(F.try_element_at("fields", f"{name}_at"))
        for name in UPLOAD_COLUMNS
    }
    parsed_columns = {
        "date": parsing.parse_date(F.col("date_text")),
        "store_nbr": parsing.parse_integer(F.col("store_nbr_text"), "bigint"),
        "family": F.col("family_text"),
        "sales": parsing.parse_decimal(F.col("sales_text")),
        "onpromotion": parsing.parse_integer(F.col("onpromotion_text"), "int"),
    }
    status = (
        F.when(F.col("width").isNull(), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "bad_shape")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("store_nbr").isNull() | F.col("family").isNull(), "bad_key")
        .when(_is_malformed("sales") | _is_malformed("onpromotion"), "bad_number")
        .otherwise("ok")
    )
    df = data_lines.join(_valid_headers(split_lines), "file_id", "left")
    df = (
        df.withColumns(raw_columns)
        .withColumns(parsed_columns)
        .withColumn("status", status)
    )
    values = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in UPLOAD_COLUMNS
    ]
    return df.select(*LINE_KEY, "status", *values, "line_text")


def replace_files(table: KeyedTable, new_df: DataFrame, lines: DataFrame) -> None:
    """Replace all existing records from the files in ``lines`` with ``new_df``."""
    changes = new_df.withColumn(REMOVED, F.lit(False))
    if table.exists():
        existing_df = table.read(matching=lines.select("file_id").distinct())
        stale_df = existing_df.join(new_df, list(LINE_KEY), "left_anti")
        changes = changes.unionByName(stale_df.withColumn(REMOVED, F.lit(True)))
    table.merge(changes)

"""Label encoding for string columns.

The dictionary is a lookup table of ``column_name``, ``value`` and ``code``. It is applied with
joins, so cardinality is not limited by the memory of a single machine.
"""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import as_label, column_value_key
from shelfcast.operators.ordering import with_ranks
from shelfcast.operators.reshape import columns_of_type, union_all

# Code assigned to values missing from the dictionary.
UNKNOWN_CODE = -1


def fit_label_encoding(*tables: DataFrame, weight: str | None = None) -> DataFrame:
    """Assign each string column's values 0-based codes in code point order, with row counts.

    Nulls are encoded under the label 'nan'. If ``weight`` is given, that column is summed
    instead of counting rows.
    """
    counts = union_all(_label_counts(table, weight) for table in tables)
    totals = counts.groupBy("column_name", "value").agg(F.sum("count").alias("n_rows"))
    ranked = with_ranks(totals, ["column_name"], ["value"], "rank")
    return ranked.select(
        "column_name", "value", (F.col("rank") - 1).alias("code"), "n_rows"
    )


def _label_counts(rows: DataFrame, weight: str | None) -> DataFrame:
    entries = [
        (F.lit(name), as_label(name)) for name in columns_of_type(rows, "string")
    ]
    label_map = F.create_map(*chain(*entries)).cast("map<string, string>")
    row_weight = F.col(weight) if weight else F.lit(1)
    return rows.select(
        row_weight.alias("count"), F.explode(label_map).alias("column_name", "value")
    )


def encode_labels(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace every string column with its label codes.

    This requires one join per column, so encode lookup tables before joining them to the sales.
    All joins use the same dictionary entries, so Spark broadcasts or shuffles them only once.
    """
    lookup = dictionary.select(column_value_key(F.col("column_name"), "value"), "code")
    joined, encoded_cols = rows, {}
    for name in columns_of_type(rows, "string"):
        join_cond = column_value_key(F.lit(name), as_label(name)) == F.col(
            f"_label_{name}"
        )
        joined = joined.join(
            lookup.toDF(f"_label_{name}", f"_code_{name}"), join_cond, "left"
        )
        encoded_cols[name] = F.coalesce(f"_code_{name}", F.lit(UNKNOWN_CODE)).alias(
            name
        )
    return joined.select([encoded_cols.get(name, name) for name in rows.columns])


def decode_labels(rows: DataFrame, dictionary: DataFrame, col_name: str) -> DataFrame:
    """Map the codes in one column back to their labels; unknown codes become null."""
    lookup = dictionary.filter(F.col("column_name") == col_name).select("value", "code")
    joined = rows.join(lookup.toDF("_value", col_name), col_name, "left")
    return joined.withColumn(col_name, F.col("_value")).select(rows.columns)

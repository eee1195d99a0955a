"""Column type inference for raw CSV data, using every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import (
    BOOLEAN,
    FLOAT,
    INTEGER,
    is_full_match,
    parse_date,
)
from shelfcast.operators.reshape import aggregate_rows

# One bit per type, in order of precedence. A value sets the bit of every type it matches.
_KIND_BITS = {"boolean": 1, "integer": 2, "float": 4, "date": 8}


def _matching_kinds_mask(text: Column) -> Column:
    # Regexes are expensive, so a cheap check guards each and few values reach more than one.
    may_be_number = F.ascii(text) <= ord("9")
    is_boolean = (F.octet_length(text) <= len("false")) & is_full_match(text, BOOLEAN)
    is_date = (F.substring(text, 5, 1) == "-") & parse_date(text).isNotNull()
    is_integer = (
        ~text.contains(".")
        & is_full_match(text, INTEGER)
        & text.try_cast("long").isNotNull()
    )
    return (
        F.when(~may_be_number, F.when(is_boolean, _KIND_BITS["boolean"]).otherwise(0))
        .when(is_date, _KIND_BITS["date"])
        .when(is_integer, _KIND_BITS["integer"] | _KIND_BITS["float"])
        .when(is_full_match(text, FLOAT), _KIND_BITS["float"])
        .when(text.isNotNull(), 0)
    )


def _kind_from_mask(mask: Column) -> Column:
    kind = F.when(mask.isNull(), "empty")
    for name, bit in _KIND_BITS.items():
        kind = kind.when(mask.bitwiseAND(bit) != 0, name)
    return kind.otherwise("text")


def infer_kinds(text: DataFrame) -> DataFrame:
    """Return one row per column of an all-string table, with the first type matching all values.

    ``kind`` is 'empty', 'boolean', 'integer', 'float', 'date' or 'text'. Empty fields do not
    affect the inferred type, but set ``has_missing``.
    """
    # Header names may contain dots or backticks, so reference the columns by position.
    positional_df = text.toDF(
        *[f"c{position}" for position in range(len(text.columns))]
    )
    profile_df = aggregate_rows(
        positional_df,
        [
            {
                "column_name": F.lit(name),
                "position": F.lit(position),
                "kind": F.bit_and(_matching_kinds_mask(positional_df[position])),
                "has_missing": F.count(positional_df[position]) < F.count("*"),
            }
            for position, name in enumerate(text.columns)
        ],
    )
    return profile_df.withColumn("kind", _kind_from_mask(F.col("kind")))

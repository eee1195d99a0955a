"""Strict string parsing: values that do not match the expected format become null.

Spark's casts are lenient. They trim spaces and accept '2020-1' as a date and '1d' as a number,
so each cast here is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import is_finite

# A CSV field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PLAIN_INTEGER = r"-?[0-9]++"
_PLAIN_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"

# Accepted formats for CSV values.
BOOLEAN = "(?i)true|false"
INTEGER = r"[+-]?[0-9]++"
FLOAT = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TYPE_PATTERNS = {
    "boolean": BOOLEAN,
    "int": INTEGER,
    "bigint": INTEGER,
    "double": f"{FLOAT}|(?i:nan|[+-]?inf(?:inity)?)",
    "date": _ISO_DATE,
    "timestamp_ntz": _ISO_DATE + r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a CSV value as a SQL type. Doubles may have an exponent, or be NaN or infinite."""
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return parse_value(text, "date")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``; null on overflow."""
    return F.when(is_full_match(text, _PLAIN_INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse an integer with an optional fractional part as a double; null on overflow."""
    number = text.try_cast("double")
    return F.when(is_full_match(text, _PLAIN_DECIMAL) & is_finite(number), number)


def strip_bom_and_cr(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(line, r"\A\x{FEFF}|\r\z", "")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    quoted_fields = F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD}),"))
    well_formed = is_full_match(terminated, f"(?:(?:{_CSV_FIELD}),)++")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_csv_line`; null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))

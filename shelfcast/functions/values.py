"""Expressions for missing values, flags and bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Placeholder for a missing value in labels and group names.
MISSING_LABEL = "nan"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def as_label(value: ColumnOrName) -> Column:
    """Cast a value to string, replacing null with ``MISSING_LABEL``."""
    return F.coalesce(to_column(value).cast("string"), F.lit(MISSING_LABEL))


def column_value_key(column_name: Column, *value: ColumnOrName) -> Column:
    """Build a join key from a column name and a value; null is distinct from every string."""
    return F.concat_ws("=", column_name, *value)


def normalize_name(name: ColumnOrName) -> Column:
    """Trim surrounding spaces and apply Unicode lowercasing. Accents are preserved."""
    return F.lower(F.trim(name))


def as_flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.coalesce(to_column(condition), F.lit(False)).cast("int")


def clip_at_zero(value: ColumnOrName) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = to_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: the sum, or 0 if the group has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def divide_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    denominator = to_column(denominator)
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def integer_divide(numerator: ColumnOrName, denominator: int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", to_column(numerator), F.lit(denominator))

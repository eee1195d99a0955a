"""Calendar features of a date. Weekdays are numbered from Monday = 0 throughout the library."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
SATURDAY = WEEKDAY_NAMES.index("sat")


def weekend_flag(date: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(date) >= SATURDAY).cast("int")


def weekend_label(date: ColumnOrName) -> Column:
    """Return 'Weekend' for Saturday and Sunday, otherwise 'Weekday'."""
    return F.when(F.weekday(date) >= SATURDAY, "Weekend").otherwise("Weekday")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def calendar_fields(date: ColumnOrName) -> dict[str, Column]:
    """Return calendar features by name. ``weekofyear`` is the ISO week; ``year`` is not ISO."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "dayofweek": F.weekday(date),
        "weekofyear": F.weekofyear(date),
        "is_weekend": weekend_flag(date),
    }

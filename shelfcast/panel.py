"""Keys and constants for the sales panel: one daily series per store and product family."""

SERIES_KEY = ("store_nbr", "family")
SERIES_DAY_KEY = (*SERIES_KEY, "date")

# A series-day may have duplicate records; the one with the highest id is the latest.
ROW_ORDER = ("date", "id")
ROW_ID_COLUMNS = ("id", "date", *SERIES_KEY)

HORIZON_DAYS = 16
DAYS_PER_WEEK = 7
DAYS_PER_YEAR = 365

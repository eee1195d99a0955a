"""Sales lags and rolling means, computed from preceding rows only to avoid target leakage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName, nan_to_null
from shelfcast.operators import days
from shelfcast.operators.ordering import with_trailing_window_columns
from shelfcast.operators.skew import Crowding
from shelfcast.panel import ROW_ORDER, SERIES_KEY, SERIES_DAY_KEY


@dataclass(frozen=True)
class RowLags:
    """Named lags and rolling means defined by row offsets rather than calendar days.

    A mean is null unless its window is full and has no null sales. The same definition applies
    to the history (via windows) and to forecasts (via an array of a series' latest values).
    """

    lags: Mapping[str, int]
    means: Mapping[str, int]

    @property
    def names(self) -> tuple[str, ...]:
        """The feature column names, lags first."""
        return (*self.lags, *self.means)

    @property
    def lookback(self) -> int:
        """The number of preceding rows the features depend on."""
        return max([*self.lags.values(), *self.means.values()])

    def over(self, window: WindowSpec) -> dict[str, Column]:
        """Return the feature expressions over an ordered window."""
        lags = {
            name: F.lag("sales", offset).over(window)
            for name, offset in self.lags.items()
        }
        return lags | {
            name: _full_window_mean(window, size) for name, size in self.means.items()
        }

    def after(self, values: Column) -> dict[str, Column]:
        """Return the next row's feature expressions from an array of sales, oldest first."""
        lags = {
            name: F.try_element_at(values, F.lit(-offset))
            for name, offset in self.lags.items()
        }
        return lags | {
            name: _tail_mean(values, size) for name, size in self.means.items()
        }

    def add_to(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName] = ROW_ORDER,
        crowding: Crowding | None = None,
    ) -> DataFrame:
        """Add the features to sales rows, keeping rows with insufficient history."""
        return with_trailing_window_columns(
            df, SERIES_KEY, order_by, self.lookback, self.over, crowding
        )


def _full_window_mean(window: WindowSpec, n_rows: int) -> Column:
    # Spark recomputes a sliding frame for every row. Propagating nulls through the sum as NaN
    # avoids a second window aggregate to count the non-null values.
    sales_or_nan = F.coalesce("sales", F.lit(float("nan")))
    total = F.sum(sales_or_nan).over(window.rowsBetween(-n_rows, -1))
    return F.when(
        F.lag("sales", n_rows).over(window).isNotNull(), nan_to_null(total / n_rows)
    )


def _tail_mean(values: Column, n_rows: int) -> Column:
    total = F.aggregate(
        F.slice(values, -n_rows, n_rows), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.when(F.size(values) >= n_rows, total / n_rows)


MONTHLY_LAGS = RowLags(
    lags={"lag_1": 1, "lag_7": 7, "lag_14": 14},
    means={"rolling_mean_7": 7, "rolling_mean_30": 30},
)
WEEKLY_LAGS = RowLags(lags={"lag7": 7}, means={"roll7": 7})


def lags_by_calendar_day(history: DataFrame) -> DataFrame:
    """Compute lags and rolling means by date, so missing or duplicate days do not shift them.

    A missing day yields a null lag and is excluded from the means rather than treated as zero.
    """
    return days.deduplicate_series_days(history).select(
        *SERIES_DAY_KEY,
        "sales",
        *[days.lagged_sales(n).alias(f"lag_{n}d") for n in (1, 7, 14)],
        *[days.trailing_sales_mean(n).alias(f"mean_{n}d") for n in (7, 30)],
        days.trailing_sales_count(30).cast("int").alias("n_30d"),
    )

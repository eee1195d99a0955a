"""Forecast error metrics and other two-column statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName, to_column

# Round errors to this many decimals so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 9


def squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the per-row squared error, or null if either input is null."""
    return F.pow(to_column(actual) - to_column(predicted), 2)


def log_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return ln(1 + actual) - ln(1 + predicted), or null if either input is null or <= -1."""
    return F.log1p(actual) - F.log1p(predicted)


def squared_log_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the square of :func:`log_error`."""
    return F.pow(log_error(actual, predicted), 2)


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate: root mean squared error over rows where both inputs are non-null."""
    return F.sqrt(F.avg(squared_error(actual, predicted)))


def rmsle(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate: root mean squared log error over rows where the log error is defined."""
    return F.sqrt(F.avg(squared_log_error(actual, predicted)))


def round_for_ranking(error: ColumnOrName) -> Column:
    """Round an error metric to the precision used for ranking."""
    return F.round(error, RANKING_DECIMALS)


def is_non_constant(value: ColumnOrName) -> Column:
    """Aggregate: whether the values differ. Floating-point error makes variance unreliable here."""
    return F.min(value) < F.max(value)


def pearson(left: ColumnOrName, right: ColumnOrName, min_pairs: int = 3) -> Column:
    """Aggregate: a struct of the non-null pair count ``n_pairs`` and Pearson ``correlation``.

    The correlation is null if there are fewer than ``min_pairs`` pairs, or if either column is
    constant across those pairs.
    """
    left, right = to_column(left), to_column(right)
    both_non_null = left.isNotNull() & right.isNotNull()
    left = F.when(both_non_null, left)
    right = F.when(both_non_null, right)
    n_pairs = F.count(left)
    corr = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    is_defined = (n_pairs >= min_pairs) & is_non_constant(left) & is_non_constant(right)
    return F.struct(
        n_pairs.alias("n_pairs"), F.when(is_defined, corr).alias("correlation")
    )

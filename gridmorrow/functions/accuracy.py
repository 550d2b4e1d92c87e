"""Accuracy metrics that compare forecast columns with ``actual_load_mw``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.settings import LABEL


def error(forecast_col: str) -> Column:
    return F.col(LABEL) - F.col(forecast_col)


def absolute_percentage_error(forecast_col: str) -> Column:
    """Return each row's absolute error as a percentage of its actual, or null if the actual is zero."""
    return 100 * F.abs(F.try_divide(error(forecast_col), F.col(LABEL)))


def mae(forecast_col: str) -> Column:
    return F.avg(F.abs(error(forecast_col)))


def zero_actuals() -> Column:
    return F.count_if(F.col(LABEL) == 0)


def mape(forecast_col: str) -> Column:
    """Return the mean absolute percentage error, or null (undefined) if any actual is zero."""
    return F.when(zero_actuals() == 0, mape_of_nonzero(forecast_col))


def mape_of_nonzero(forecast_col: str) -> Column:
    """Return the mean absolute percentage error over rows with a nonzero actual."""
    return F.avg(absolute_percentage_error(forecast_col))


def pinball_loss(forecast_col: str, quantile: Column | float) -> Column:
    """Return the mean pinball loss for a quantile, or null if any row with an actual has no forecast."""
    residual = error(forecast_col)
    loss = F.greatest(residual * quantile, residual * (quantile - 1))
    return F.when(F.count(residual) == F.count(LABEL), F.avg(loss))


def within(
    actual: Column, lower: Column, upper: Column, margin: Column | float = 0.0
) -> Column:
    """Check whether the actual is in the closed interval widened by ``margin``. False if a bound is null."""
    return F.coalesce(actual.between(lower - margin, upper + margin), F.lit(False))


def coverage(margin: Column | float = 0.0) -> Column:
    """Return the fraction of non-null actuals within the q10 to q90 interval widened by ``margin``."""
    actual = F.col(LABEL)
    is_covered = within(
        actual, F.col("q10_forecast_mw"), F.col("q90_forecast_mw"), margin
    )
    return F.avg(F.when(actual.isNotNull(), is_covered.cast("double")))

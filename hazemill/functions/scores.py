"""Model evaluation metrics as aggregate expressions, and their pass thresholds."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from hazemill.functions.numeric import has_variation


class MetricThreshold(NamedTuple):
    """A threshold that a metric must strictly beat, and the verdict to report if it does not."""

    threshold: float
    lower_is_better: bool
    otherwise: str


# The project's pass thresholds, keyed by metric name.
METRIC_THRESHOLDS = {
    "mae": MetricThreshold(20.0, True, "ACCEPTABLE"),
    "r2": MetricThreshold(0.5, False, "NEEDS WORK"),
    "accuracy": MetricThreshold(0.7, False, "NEEDS WORK"),
    "cv_r2_std": MetricThreshold(0.05, True, "VARIABLE"),
}


def mae(predicted: str = "reg_pred", actual: str = "next_day_aqi") -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(col(predicted) - col(actual)))


def mse(predicted: str = "reg_pred", actual: str = "next_day_aqi") -> Column:
    """Compute the mean squared error."""
    error = col(predicted) - col(actual)
    return avg(error * error)


def r2(predicted: str = "reg_pred", actual: str = "next_day_aqi") -> Column:
    """Compute the coefficient of determination, or null if the actual values are constant."""
    unexplained_ratio = try_divide(mse(predicted, actual), var_pop(actual))
    return when(has_variation(col(actual)), 1 - unexplained_ratio)


def accuracy(predicted: str = "clf_pred", actual: str = "risk_level") -> Column:
    """Compute the fraction of correctly classified rows."""
    return avg((col(predicted) == col(actual)).cast("int"))


def regression_scores() -> list[Column]:
    """Return the `mae`, `rmse` and `r2` aggregates for the next-day prediction."""
    return [mae().alias("mae"), sqrt(mse()).alias("rmse"), r2().alias("r2")]


def verdict(metric: str, value: Column) -> Column:
    """Return `PASS` if the value beats the metric's threshold, otherwise its fallback verdict."""
    rule = METRIC_THRESHOLDS[metric]
    passes = value < rule.threshold if rule.lower_is_better else value > rule.threshold
    return when(passes, "PASS").otherwise(rule.otherwise)

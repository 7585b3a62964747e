"""Error analysis for next-day AQI forecasts.

The reports take residuals: processed rows with a `model_version`, the predictions `reg_pred` and
`clf_pred`, and the error columns added by `compute_residuals`. Residuals can come from either
logged forecasts or newly scored test rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    month,
    row_number,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)

from hazemill.columns import HOURLY_KEY, STATION_HOUR_KEY
from hazemill.functions import air_quality, calendar, scores
from hazemill.functions.numeric import comparable, is_finite, has_variation
from hazemill.operators.ordering import get_last_per_key, with_rank
from hazemill.operators.quantiles import estimated_quantiles, exact_quantiles
from hazemill.sources.scratch import materialize

MODEL_VERSION_COLUMN = "model_version"
FORECAST_KEY = (MODEL_VERSION_COLUMN, *STATION_HOUR_KEY)

HISTOGRAM_BINS = 60
DENSITY_STEP = 5.0
TIMELINE_ROWS = 14 * 24
TIMELINE_MIN_ROWS = 48
EXAMPLE_AQI = 120


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each model and station hour."""
    is_valid = is_finite(col("reg_pred")) & col("clf_pred").isin(
        *air_quality.RISK_LEVELS
    )
    return get_last_per_key(
        forecast_log.filter(is_valid), FORECAST_KEY, ["issued_at", "forecast_id"]
    )


def compute_residuals(predictions: DataFrame) -> DataFrame:
    """Project scored rows to the residual columns. A positive error is an overprediction."""
    error = col("reg_pred") - col("next_day_aqi")
    return predictions.select(
        MODEL_VERSION_COLUMN,
        *HOURLY_KEY,
        "season_encoded",
        "aqi",
        "next_day_aqi",
        "risk_level",
        "reg_pred",
        "clf_pred",
        error.alias("reg_error"),
        F.abs(error).alias("abs_error"),
    )


def compute_forecast_residuals(processed: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner-join processed rows with the latest forecasts and compute their residuals."""
    return compute_residuals(processed.join(forecasts, list(STATION_HOUR_KEY)))


def compute_regression_metrics(residuals: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, R-squared, bias and the error's population standard deviation per model."""
    return residuals.groupBy(MODEL_VERSION_COLUMN).agg(
        count("*").alias("n_rows"),
        *scores.regression_scores(),
        avg("reg_error").alias("mean_error"),
        stddev_pop("reg_error").alias("std_error"),
    )


def compute_residual_histogram(residuals: DataFrame) -> DataFrame:
    """Count each model's errors in 60 equal-width bins.

    Empty bins are included, and the last bin includes its upper edge.
    """
    error = col("reg_error")
    errors = materialize(residuals.select(MODEL_VERSION_COLUMN, error))
    margin = when(has_variation(error), 0.0).otherwise(0.5)
    ranges = errors.groupBy(MODEL_VERSION_COLUMN).agg(
        (F.min(error) - margin).alias("low"), (F.max(error) + margin).alias("high")
    )
    low = col("low")
    width = col("high") - col("low")
    bin_index = floor(try_divide(error - low, width) * HISTOGRAM_BINS).cast("int")

    def bin_edge(index: Column) -> Column:
        return low + (index * width) / HISTOGRAM_BINS

    return (
        errors.join(materialize(ranges), MODEL_VERSION_COLUMN)
        .groupBy(
            *ranges.columns, least(bin_index, lit(HISTOGRAM_BINS - 1)).alias("bin")
        )
        .agg(count("*").alias("n_rows"))
        .groupBy(*ranges.columns)
        .agg(
            map_from_entries(collect_list(struct("bin", "n_rows"))).alias("filled_bins")
        )
        .withColumn("bin", explode(sequence(lit(0), lit(HISTOGRAM_BINS - 1))))
        .select(
            MODEL_VERSION_COLUMN,
            "bin",
            bin_edge(col("bin")).alias("bin_low"),
            bin_edge(col("bin") + 1).alias("bin_high"),
            coalesce(try_element_at("filled_bins", "bin"), lit(0)).alias("n_rows"),
        )
    )


def _bin_lower_edge(col_name: str) -> Column:
    """Round down to a multiple of `DENSITY_STEP`, using modulo as `floor` is limited to a long."""
    remainder = col(col_name) % DENSITY_STEP
    return col(col_name) - remainder - when(remainder < 0, DENSITY_STEP).otherwise(0.0)


def compute_prediction_density(residuals: DataFrame) -> DataFrame:
    """Compute a 2D histogram of predicted versus actual AQI, with bins of 5 by 5 points.

    `actual_low` and `predicted_low` are a bin's lower edges. Empty bins are omitted.
    """
    return residuals.groupBy(
        MODEL_VERSION_COLUMN,
        _bin_lower_edge("next_day_aqi").alias("actual_low"),
        _bin_lower_edge("reg_pred").alias("predicted_low"),
    ).agg(count("*").alias("n_rows"), avg("reg_error").alias("mean_error"))


def summarize_residuals_by_prediction(residuals: DataFrame) -> DataFrame:
    """Summarize each model's signed errors by predicted AQI, in bins of five points.

    `pred_low` is a bin's lower edge, and empty bins are omitted. `std_error` is the population
    standard deviation, and the median is exact.
    """
    key = [MODEL_VERSION_COLUMN, "pred_low"]
    error = col("reg_error")
    errors = materialize(
        residuals.select(
            MODEL_VERSION_COLUMN,
            _bin_lower_edge("reg_pred").alias("pred_low"),
            "reg_pred",
            error,
        )
    )
    summary = errors.groupBy(*key).agg(
        count("*").alias("n_rows"),
        avg("reg_pred").alias("mean_pred"),
        avg(error).alias("mean_error"),
        when(has_variation(error), stddev_pop(error)).otherwise(0.0).alias("std_error"),
        F.min(error).alias("min_error"),
        F.max(error).alias("max_error"),
    )
    medians = exact_quantiles(errors, key, "reg_error", {"median_error": 0.5})
    return summary.join(medians, key).select(
        *summary.columns[:-1], "median_error", "max_error"
    )


def summarize_error_by_hour(residuals: DataFrame) -> DataFrame:
    """Compute the MAE by the scored row's hour of day, with a rush-hour flag."""
    return residuals.groupBy(MODEL_VERSION_COLUMN, "hour").agg(
        calendar.rush_hour_flag(col("hour")).alias("is_rush_hour"),
        count("*").alias("n_rows"),
        avg("abs_error").alias("mean_abs_error"),
    )


def _summarize_absolute_error_by(residuals: DataFrame, group_col: str) -> DataFrame:
    """Summarize absolute error per model and group: mean, exact median and sample stddev."""
    key = [MODEL_VERSION_COLUMN, group_col]
    errors = materialize(residuals.select(*key, "abs_error"))
    summary = errors.groupBy(*key).agg(
        count("*").alias("n_rows"),
        avg("abs_error").alias("mean_abs_error"),
        stddev_samp("abs_error").alias("std_abs_error"),
    )
    medians = exact_quantiles(errors, key, "abs_error", {"median_abs_error": 0.5})
    return summary.join(medians, key).select(
        *key, "n_rows", "mean_abs_error", "median_abs_error", "std_abs_error"
    )


def summarize_error_by_season(residuals: DataFrame) -> DataFrame:
    """Compute mean, median and stddev of the absolute error by season, ranked by ascending MAE."""
    seasonal = residuals.withColumn(
        "season", calendar.season_short_name(col("season_encoded"))
    )
    rank_window = Window.partitionBy(MODEL_VERSION_COLUMN).orderBy(
        comparable(col("mean_abs_error")), "season"
    )
    rank = row_number().over(rank_window).cast("long")
    return _summarize_absolute_error_by(seasonal, "season").withColumn("rank", rank)


def summarize_error_by_location(residuals: DataFrame) -> DataFrame:
    """Compute mean and median absolute error by location name, ranked by ascending MAE."""
    errors = _summarize_absolute_error_by(residuals, "location").drop("std_abs_error")
    order = [comparable(col("mean_abs_error")), col("location")]
    return with_rank(errors, order, within=[MODEL_VERSION_COLUMN])


def estimate_error_bands(residuals: DataFrame) -> DataFrame:
    """Estimate the half-widths of the 50, 68 and 95% error bands per model and actual risk level."""
    probabilities = {"band_50": 0.5, "band_68": 0.68, "band_95": 0.95}
    return residuals.groupBy(MODEL_VERSION_COLUMN, "risk_level").agg(
        count("*").alias("n_rows"), *estimated_quantiles("abs_error", probabilities)
    )


def build_prediction_timeline(residuals: DataFrame) -> DataFrame:
    """Return actual and predicted AQI for the first 336 scored rows of each model and location.

    Groups with fewer than 48 rows are dropped. Spark applies the row limit in every task before
    the shuffle, so a large group is never shuffled in full.
    """
    group_window = Window.partitionBy(MODEL_VERSION_COLUMN, "location")
    time_window = group_window.orderBy(
        "date", "hour", "location_id", "latitude", "longitude"
    )
    output_cols = (*STATION_HOUR_KEY, "next_day_aqi", "reg_pred")
    return (
        residuals.withColumn("seq", row_number().over(time_window))
        .filter(col("seq") <= TIMELINE_ROWS)
        .withColumn("window_mae", avg("abs_error").over(group_window))
        .withColumn("length", count("*").over(group_window))
        .filter(col("length") >= TIMELINE_MIN_ROWS)
        .select(MODEL_VERSION_COLUMN, "location", "seq", *output_cols, "window_mae")
    )


def compute_forecast_skill(residuals: DataFrame) -> DataFrame:
    """Compute each model's monthly MAE skill score against a persistence baseline (current AQI)."""
    mae = scores.mae()
    persistence_mae = scores.mae(predicted="aqi")
    by_month = residuals.groupBy(
        MODEL_VERSION_COLUMN, year("date").alias("year"), month("date").alias("month")
    )
    return by_month.agg(
        count("*").alias("n_rows"),
        mae.alias("mae"),
        persistence_mae.alias("persistence_mae"),
        (1 - try_divide(mae, persistence_mae)).alias("skill"),
    )


def evaluate_forecast_thresholds(residuals: DataFrame) -> DataFrame:
    """Check each model against the metric thresholds and compute the coverage of its MAE band."""
    scored = materialize(
        residuals.select(
            MODEL_VERSION_COLUMN,
            "next_day_aqi",
            "reg_pred",
            "abs_error",
            "risk_level",
            "clf_pred",
        )
    )
    metric_exprs = {
        "mae": scores.mae(),
        "r2": scores.r2(),
        "accuracy": scores.accuracy(),
    }
    metrics = materialize(
        scored.groupBy(MODEL_VERSION_COLUMN).agg(
            *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    mae = col("mae")
    is_within_mae = comparable(col("abs_error")) <= comparable(mae)
    verdicts = [
        scores.verdict(name, comparable(col(name))).alias(f"{name}_verdict")
        for name in metric_exprs
    ]
    return (
        scored.join(metrics, MODEL_VERSION_COLUMN)
        .groupBy(*metrics.columns)
        .agg(
            *verdicts,
            (EXAMPLE_AQI - mae).alias("band_low"),
            (EXAMPLE_AQI + mae).alias("band_high"),
            avg(is_within_mae.cast("int")).alias("band_coverage"),
        )
    )

"""Model evaluation queries over the forecast log."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import classification, forecast_errors, weather
from hazemill.queries import _inputs
from hazemill.sources.tables import read_table


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to the processed rows they scored and compute residuals."""
    processed_df = _inputs.load_processed_without_weather(spark, data_dir)
    weather_df = _inputs.load_clean_weather(spark, data_dir)
    actuals_df = weather.with_season_code(
        weather.join_weather(processed_df, weather_df)
    )
    forecasts_df = forecast_errors.get_latest_forecasts(
        read_table(spark, data_dir, "forecast_log")
    )
    return forecast_errors.compute_forecast_residuals(actuals_df, forecasts_df)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, R-squared, bias and residual spread for each model."""
    return forecast_errors.compute_regression_metrics(
        forecast_residuals(spark, data_dir)
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of residuals for each model."""
    return forecast_errors.compute_residual_histogram(
        forecast_residuals(spark, data_dir)
    )


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of predicted versus actual AQI for each model."""
    return forecast_errors.compute_prediction_density(
        forecast_residuals(spark, data_dir)
    )


def residuals_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's residual bias and spread by predicted AQI."""
    return forecast_errors.summarize_residuals_by_prediction(
        forecast_residuals(spark, data_dir)
    )


def error_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's forecast error by season."""
    return forecast_errors.summarize_error_by_season(
        forecast_residuals(spark, data_dir)
    )


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean absolute error by hour of day."""
    return forecast_errors.summarize_error_by_hour(forecast_residuals(spark, data_dir))


def error_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's forecast error by location."""
    return forecast_errors.summarize_error_by_location(
        forecast_residuals(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's risk-level confusion matrix, as counts and row percentages."""
    return classification.confusion_matrix(forecast_residuals(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and risk class, along with their averages."""
    return classification.class_report(forecast_residuals(spark, data_dir))


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted AQI for each location's first 336 scored hours."""
    return forecast_errors.build_prediction_timeline(
        forecast_residuals(spark, data_dir)
    )


def forecast_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model against acceptance thresholds and report how often errors are within MAE."""
    return forecast_errors.evaluate_forecast_thresholds(
        forecast_residuals(spark, data_dir)
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the persistence baseline (tomorrow equals now) by month."""
    return forecast_errors.compute_forecast_skill(forecast_residuals(spark, data_dir))


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prediction interval widths for each model."""
    return forecast_errors.estimate_error_bands(forecast_residuals(spark, data_dir))

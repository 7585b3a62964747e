"""Data quality metrics: row counts per preprocessing stage, completeness and column profiles."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide
from pyspark.sql.types import NumericType

from hazemill.columns import CALENDAR_FEATURES, FEATURES, LAGS, ROLLING_MEANS, TARGETS
from hazemill.functions.numeric import all_of
from hazemill.operators.cleaning import reading_validation_rules
from hazemill.operators.features import (
    build_hourly_features,
    is_complete,
    has_history_and_target,
)
from hazemill.operators.weather import is_clean_weather, with_time_columns

ENGINEERED_COLUMNS = (
    "hour",
    *CALENDAR_FEATURES,
    *LAGS,
    *ROLLING_MEANS,
    "temp_humidity",
    "next_day_aqi",
)


def reading_stage_aggregates() -> dict[str, Column]:
    """Return aggregates that count the raw readings remaining after each cleaning step."""
    rules = reading_validation_rules()
    return {
        "readings": F.count("*"),
        "value_present": count_if(rules["missing"]),
        "value_in_range": count_if(rules["out_of_range"]),
        "readings_clean": count_if(all_of(rules.values())),
    }


def weather_stage_aggregates() -> dict[str, Column]:
    """Return aggregates that count raw weather rows before and after cleaning."""
    return {"weather": F.count("*"), "weather_clean": count_if(is_clean_weather())}


def feature_stage_aggregates() -> dict[str, Column]:
    """Return aggregates that count the `build_hourly_features` rows remaining after each filter."""
    return {
        "hourly": F.count("*"),
        "merged": F.count("*"),
        "lag_present": F.count("lag_pm25_24h"),
        "processed": count_if(has_history_and_target()),
        "trainable": count_if(is_complete(FEATURES + TARGETS)),
    }


def _aggregate_and_unpivot(
    df: DataFrame, label_col: str, aggregates: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute all aggregates in one pass, and unpivot them to one row per name."""
    structs = [
        struct(lit(name).alias(label_col), *columns)
        for name, columns in aggregates.items()
    ]
    return df.agg(array(*structs).alias("figures")).select(inline("figures"))


def compute_stage_counts(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the row count at each stage, from raw input to the training set."""

    def count_stages(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
        aggregates = {stage: [count.alias("n_rows")] for stage, count in stages.items()}
        return _aggregate_and_unpivot(df, "stage", aggregates)

    stage_counts = (
        count_stages(readings, reading_stage_aggregates()),
        count_stages(with_time_columns(weather), weather_stage_aggregates()),
        count_stages(
            build_hourly_features(readings, weather), feature_stage_aggregates()
        ),
    )
    return reduce(DataFrame.unionByName, stage_counts)


def compute_feature_completeness(features: DataFrame) -> DataFrame:
    """Count non-null and null values in each engineered column from `build_hourly_features`."""

    def completeness_aggs(name: str) -> list[Column]:
        return [
            F.count(name).alias("n_present"),
            (F.count("*") - F.count(name)).alias("n_null"),
        ]

    return _aggregate_and_unpivot(
        features,
        "feature",
        {name: completeness_aggs(name) for name in ENGINEERED_COLUMNS},
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each numeric column, ignoring its nulls."""

    def profile_aggs(name: str) -> list[Column]:
        value = col(name).cast("double")
        return [
            F.count(value).alias("n_present"),
            try_divide(F.sum(value), F.count(value)).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return _aggregate_and_unpivot(
        df, "column_name", {name: profile_aggs(name) for name in numeric_cols}
    )

"""Stage 2: build the processed hourly table from raw readings and weather."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from hazemill.columns import PROCESSED_COLUMNS, WEATHER_MEASURES
from hazemill.functions.numeric import all_of
from hazemill.operators import quality
from hazemill.operators.cleaning import reading_validation_rules
from hazemill.operators.features import (
    compute_corrected_means,
    build_features_from_means,
    has_history_and_target,
)
from hazemill.operators.series import sort_partitions_by_station
from hazemill.operators.weather import is_clean_weather, with_time_columns
from hazemill.plans.workspace import StageOutput, Stage, Workspace
from hazemill.session import run_concurrently
from hazemill.sources.scratch import staged

ROW_TABLES = ("processed", "pending", "warm_up")


def _range_aggregates(columns: Sequence[str], condition: Column) -> dict[str, Column]:
    agg_functions = {"min": F.min, "mean": avg, "max": F.max}
    return {
        f"{column}_{name}": agg_function(when(condition, col(column)))
        for column in columns
        for name, agg_function in agg_functions.items()
    }


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _preprocess(readings: DataFrame, workspace: Workspace, output: StageOutput) -> None:
    weather = workspace.input("weather_raw")
    corrections = workspace.settings.corrections

    def write_tables() -> None:
        is_weather_missing = col("weather_missing")
        hourly_metrics = {
            **quality.feature_stage_aggregates(),
            **_range_aggregates(["pm25", "aqi"], lit(True)),
            "without_weather": count_if(is_weather_missing),
            **{
                f"{name}_filled": F.max(when(is_weather_missing, col(name)))
                for name in WEATHER_MEASURES
            },
        }
        target_table = (
            when(has_history_and_target(), "processed")
            .when(col("next_day_aqi").isNull(), "pending")
            .otherwise("warm_up")
        )
        reading_metrics = quality.reading_stage_aggregates() | _range_aggregates(
            ["pm25"], all_of(reading_validation_rules().values())
        )
        reading_observation = Observation()
        hourly_observation = Observation()
        observed_readings = readings.observe(
            reading_observation, *_alias_aggregates(reading_metrics)
        )
        with staged(
            sort_partitions_by_station(
                compute_corrected_means(observed_readings, corrections)
            )
        ) as means:
            features = build_features_from_means(
                means, weather, corrections, stored=True
            )
            observed_features = features.observe(
                hourly_observation, *_alias_aggregates(hourly_metrics)
            )
            output.write_split(
                observed_features.select(*PROCESSED_COLUMNS), target_table, ROW_TABLES
            )
            # AQE prunes an empty stage along with its observation, so aggregate directly in that case.
            fallback_metrics = (
                readings.agg(*_alias_aggregates(reading_metrics)).first().asDict()
                if means.isEmpty()
                else None
            )
        output.report.update(
            readings=fallback_metrics or reading_observation.get,
            hourly=hourly_observation.get,
        )

    def report_weather_metrics() -> None:
        weather_metrics = quality.weather_stage_aggregates() | _range_aggregates(
            WEATHER_MEASURES, is_clean_weather()
        )
        output.report["weather"] = (
            with_time_columns(weather)
            .agg(*_alias_aggregates(weather_metrics))
            .first()
            .asDict()
        )

    run_concurrently(output.spark, [write_tables, report_weather_metrics])
    all_rows = reduce(DataFrame.union, map(output.read, ROW_TABLES))
    summaries = {
        "feature_completeness": quality.compute_feature_completeness(all_rows),
        "profile": quality.profile_numeric_columns(output.read("processed")),
    }
    run_concurrently(
        output.spark, [partial(output.write, *item) for item in summaries.items()]
    )


def preprocess_archive(workspace: Workspace, output: StageOutput) -> None:
    """Write the processed table from the archived readings and report data quality metrics.

    Hourly rows excluded from `processed` are written too: `pending` holds each station's latest
    rows, which have no target yet, and `warm_up` holds its earliest rows, which lack history.
    `feature_completeness` and `profile` summarise the columns.
    """
    _preprocess(workspace.input("readings_raw"), workspace, output)


def preprocess_collected(workspace: Workspace, output: StageOutput) -> None:
    """Write the processed table from the output of the collect stage."""
    _preprocess(workspace.output_of("collect").read("deliveries"), workspace, output)


def read_processed_table(workspace: Workspace) -> DataFrame:
    """Read the processed table for use in downstream stages."""
    return workspace.output_of(PREPROCESS.name).read("processed")


PREPROCESS = Stage(
    "preprocess",
    preprocess_archive,
    tables=("readings_raw", "weather_raw"),
    settings=("corrections",),
)
PREPROCESS_COLLECTED = Stage(
    "preprocess",
    preprocess_collected,
    tables=("weather_raw",),
    after=("collect",),
    settings=("corrections",),
)

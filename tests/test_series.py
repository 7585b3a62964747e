"""Series values do not depend on how the data is partitioned into slices and blocks."""

import random

import pytest
from pyspark.sql.functions import count, spark_partition_id

from hazemill.operators import series
from hazemill.operators.cleaning import clean_readings
from hazemill.operators.features import preprocess
from hazemill.operators.hourly import compute_hourly_mean
from hazemill.settings import Corrections
from hazemill.sources.tables import read_table
from tests.support import make_df, reading, to_records


def to_sorted_reprs(df) -> list[str]:
    return sorted(map(repr, to_records(df)))


def test_hourly_mean_has_no_summation_error_at_aqi_breakpoint(spark):
    readings_df = make_df(spark, "readings_raw", [reading(pm25=12.1)] * 3)
    assert compute_hourly_mean(clean_readings(readings_df)).first().pm25 == 12.1


@pytest.mark.parametrize("slice_rows", [7, 100, 300])
def test_slicing_skewed_stations_gives_identical_results(
    spark, awkward_dir, slice_rows
):
    readings_df = read_table(spark, awkward_dir, "readings_raw")
    unsliced_df = series.build_series_from_readings(readings_df)
    assert to_sorted_reprs(
        series.build_series_from_readings(readings_df, slice_rows)
    ) == to_sorted_reprs(unsliced_df)


@pytest.mark.parametrize(
    ("corrections", "expected"),
    [
        (Corrections(), (12.05, 500, 500, 0)),
        (Corrections(drop_repeats=True), (12.1, 51, 51, 0)),
        (Corrections(published_index=True), (12.05, 50, 50, 0)),
        (Corrections(season_from_month=True), (12.05, 500, 500, 2)),
    ],
)
def test_each_correction_changes_only_its_own_rule(spark, corrections, expected):
    july_hours = range(24 * 190, 24 * 193)
    rows = [
        reading(hour, pm25) for hour in july_hours for pm25 in (12.0, 12.0, 12.0, 12.2)
    ]
    readings_df = make_df(spark, "readings_raw", rows)
    weather_df = make_df(spark, "weather_raw", [])
    processed_df = preprocess(readings_df, weather_df, corrections)
    actual = processed_df.select(
        "pm25", "aqi", "next_day_aqi", "season_encoded"
    ).collect()
    assert list(map(tuple, actual)) == [expected] * 24


def test_slicing_dense_periods_and_long_gaps_gives_identical_results(spark):
    rng = random.Random(3)
    rows = [
        reading(hour, rng.uniform(1, 99), location=f"Mast {i}")
        for hour in rng.sample(range(9000), 300)
        for i in range(rng.choice([1] * 30 + [20, 400]))
    ]
    readings_df = make_df(spark, "readings_raw", rows)
    unsliced_df = series.build_series_from_readings(readings_df)
    assert to_sorted_reprs(
        series.build_series_from_readings(readings_df, 50)
    ) == to_sorted_reprs(unsliced_df)


def test_station_with_many_names_per_hour_is_split_across_partitions(spark):
    rows = [
        reading(hour, location=f"Mast {i}") for hour in range(100) for i in range(60)
    ]
    readings_df = make_df(spark, "readings_raw", rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sliced_df = series.build_series_from_readings(readings_df, slice_rows=250)
        partition_sizes = (
            sliced_df.groupBy(spark_partition_id())
            .agg(count("rolling_mean_7d"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(n_rows for _, n_rows in partition_sizes) == len(rows)
    assert max(n_rows for _, n_rows in partition_sizes) <= len(rows) / 3

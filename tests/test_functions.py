"""Tests for column expressions, focusing on boundary values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hazemill.functions import air_quality, calendar, numeric, scores, timestamps
from hazemill.functions.sql import register_sql_functions
from tests.awkward import BAD_TIMESTAMPS, EDGE_TIMESTAMPS
from tests.support import make_df


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, data_type, values):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply


def test_aqi_at_band_breakpoints(evaluate):
    breakpoints = [
        0.0,
        12.0,
        12.1,
        35.4,
        35.5,
        55.4,
        55.5,
        150.4,
        150.5,
        250.4,
        250.5,
        500.4,
    ]
    expected = [0, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, 500]
    assert evaluate(air_quality.aqi, "double", breakpoints) == expected


def test_aqi_outside_bands(evaluate):
    gaps = [12.05, 35.45, 55.45, 150.45, 250.45]
    assert evaluate(air_quality.aqi, "double", [*gaps, 501.0]) == [500] * 6
    assert evaluate(air_quality.aqi, "double", [None, math.nan, -1.0]) == [None] * 3
    assert all(evaluate(air_quality.between_bands, "double", gaps))
    assert not any(
        evaluate(air_quality.between_bands, "double", [-1.0, 12.0, 12.1, 501.0])
    )


def test_aqi_rounds_half_to_even(evaluate):
    assert evaluate(air_quality.aqi, "double", [3.0, 9.0]) == [12, 38]


def test_truncation_to_tenths_is_decimal_exact_and_makes_aqi_monotonic(evaluate):
    hundredths = range(50_001)
    values = [number / 100 for number in hundredths]
    truncated = evaluate(air_quality.cut_to_tenths, "double", values)
    assert truncated == [number // 10 / 10 for number in hundredths]
    aqi_values = evaluate(air_quality.aqi, "double", truncated)
    assert aqi_values == sorted(aqi_values)


def test_risk_level_upper_bounds_are_inclusive(evaluate):
    aqi_values = [0.0, 50.0, 50.2, 100.0, 101.0, 150.0, 200.0, 300.0, 300.1, None]
    assert evaluate(air_quality.risk_level, "double", aqi_values) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        None,
    ]


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    values = [(number / 20,) for number in range(-5, 10_100)] + [(None,), (math.nan,)]
    aqi_col = air_quality.aqi(F.col("pm25"))
    label_col = air_quality.risk_label(air_quality.risk_level(aqi_col))
    is_match = expr("aqi_of(pm25)").eqNullSafe(aqi_col) & expr(
        "risk_label_of(risk_level_of(aqi_of(pm25)))"
    ).eqNullSafe(label_col)
    assert all(
        row[0]
        for row in make_df(spark, "pm25 double", values).select(is_match).collect()
    )


def test_timestamp_validation_is_strict(evaluate):
    assert evaluate(timestamps.is_valid_timestamp, "string", BAD_TIMESTAMPS).count(
        False
    ) == len(BAD_TIMESTAMPS)
    assert all(evaluate(timestamps.is_valid_timestamp, "string", EDGE_TIMESTAMPS))


def test_utc_time_applies_offset_and_local_hour_ignores_it(evaluate):
    parsed = [datetime.fromisoformat(text) for text in EDGE_TIMESTAMPS]
    utc_times = [(ts - ts.utcoffset()).replace(tzinfo=None) for ts in parsed]
    assert evaluate(timestamps.utc_time, "string", EDGE_TIMESTAMPS) == utc_times
    assert evaluate(timestamps.written_hour, "string", EDGE_TIMESTAMPS) == [
        ts.hour for ts in parsed
    ]


def test_single_day_utc_date_range(evaluate):
    day = date(2024, 5, 2)
    texts = [
        "2024-05-02T05:29:59+05:30",
        "2024-05-02T00:00:00Z",
        "2024-05-03T05:00:00+05:30",
        "x",
    ]
    in_range = evaluate(
        lambda col: timestamps.is_utc_date_between(col, day, day), "string", texts
    )
    assert in_range == [False, True, True, None]


def test_season_encoding_by_month_and_name(evaluate):
    expected_by_month = [0, 0, 1, 1, 2, 2, 2, 2, 2, 3, 3, 0]
    assert evaluate(calendar.season_of_month, "int", range(1, 13)) == expected_by_month
    names = ["Second Inter-monsoon", "southwest monsoon", None]
    assert evaluate(calendar.season_of_name, "string", names) == [3, 0, 0]


def test_display_rounding_is_half_to_even_on_decimal_value(evaluate):
    values = [34.45, 34.55, 34.4500001, 34.450001, None]
    assert evaluate(numeric.one_decimal, "double", values) == [
        34.4,
        34.6,
        34.4,
        34.5,
        None,
    ]


def test_floating_point_error_does_not_affect_comparison_at_rounding_tie(evaluate):
    means = [55.58593749999996, 55.5859375, 55.58593750000003, 55.5859374]
    assert evaluate(numeric.comparable, "double", means) == [55.585938] * 3 + [
        55.585937
    ]


def test_correlation_and_r2_are_null_for_constant_column(spark):
    df = spark.range(1000, numPartitions=7).withColumn(
        "constant", F.col("id") * 0 + 0.1
    )
    metrics = numeric.pearson_corr(F.col("id"), F.col("constant")), scores.r2(
        "id", "constant"
    )
    assert tuple(df.agg(*metrics).first()) == (None, None)


def test_pass_thresholds_are_exclusive(evaluate):
    def get_verdicts(metric, values):
        return evaluate(lambda col: scores.verdict(metric, col), "double", values)

    assert get_verdicts("mae", [19.9, 20.0]) == ["PASS", "ACCEPTABLE"]
    assert get_verdicts("r2", [0.51, 0.5, None]) == ["PASS", "NEEDS WORK", "NEEDS WORK"]
    assert get_verdicts("cv_r2_std", [0.04, 0.05]) == ["PASS", "VARIABLE"]

"""Small test cases with hand-computed expected results."""

import json
from datetime import timedelta

import pytest

from hazemill.operators.agreement import compute_sensor_agreement
from hazemill.operators.cleaning import clean_readings
from hazemill.operators.forecast_errors import (
    compute_residual_histogram,
    summarize_residuals_by_prediction,
)
from hazemill.plans.archive import CurrentReadingsTable
from hazemill.sources.pages import parse_measurement_pages
from tests.support import START, make_df, reading


@pytest.fixture
def rated(spark):
    """Return actual and predicted risk levels for one model.

    Level 0 is predicted correctly in 3 of 4 rows. Level 1 is predicted correctly once and
    misclassified once as level 3, which never occurs as an actual label.
    """
    label_pairs = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 3)]
    schema = "model_version string, risk_level int, clf_pred int"
    return make_df(spark, schema, [("m", *pair) for pair in label_pairs])


def test_residual_histogram(spark):
    errors = [("wide", error) for error in (-30.0, -29.5, 0.0, 29.0, 30.0)] + [
        ("flat", 2.0)
    ] * 2
    histogram_df = compute_residual_histogram(
        make_df(spark, "model_version string, reg_error double", errors)
    )
    assert histogram_df.count() == 120
    assert sorted(map(tuple, histogram_df.filter("n_rows > 0").collect())) == [
        ("flat", 30, 2.0, pytest.approx(2 + 1 / 60), 2),
        ("wide", 0, -30, -29, 2),
        ("wide", 30, 0, 1, 1),
        ("wide", 59, 29, 30, 2),
    ]


def test_upsert_resolves_conflicting_reading_versions(spark, tmp_path):
    later_arrival = {"landed_at": START + timedelta(1)}
    # One case per sensor: existing versions, incoming versions, expected (station, value, action).
    cases = [
        ([{"pm25": 9.0}], [{"pm25": 1.0}], (1, 1.0, "updated")),
        ([{"pm25": 9.0} | later_arrival], [{"pm25": 1.0}], (1, 9.0, "kept")),
        ([{"pm25": 9.0}], [{"pm25": None} | later_arrival], (1, None, "updated")),
        ([{"pm25": None}, {"pm25": 2.0}, {"pm25": float("nan")}], [], (1, 2.0, "kept")),
        ([], [{"location_id": 7}, {"location_id": 8}], (8, 20.0, "inserted")),
    ]
    existing_rows, incoming_rows = (
        [
            reading(sensor_id=i, **version)
            for i, case in enumerate(cases)
            for version in case[side]
        ]
        for side in (0, 1)
    )
    table = CurrentReadingsTable(spark, str(tmp_path))
    table.load(make_df(spark, "readings_raw", existing_rows))
    incoming_df = make_df(spark, "readings_raw", incoming_rows)
    table.merge(incoming_df.withColumnRenamed("landed_at", "fetched_at"))
    actual = (
        table.read()
        .orderBy("sensor_id")
        .select("location_id", "pm25", "action")
        .collect()
    )
    assert list(map(tuple, actual)) == [expected for _, _, expected in cases]


def test_residuals_by_prediction(spark):
    errors = [
        (100.0, 1.0),
        (104.99, 3.0),
        (105.0, 0.1),
        (105.0, 0.1),
        (-0.1, -2.0),
        (1e20, 1e20),
    ]
    schema = "model_version string, reg_pred double, reg_error double"
    summary_df = summarize_residuals_by_prediction(
        make_df(spark, schema, [("m", *pair) for pair in errors])
    )
    assert {row.pred_low: row[2:] for row in summary_df.collect()} == {
        -5: (1, -0.1, -2, 0, -2, -2, -2),
        100: (2, pytest.approx(102.495), 2, 1, 1, 2, 3),
        105: (2, 105, 0.1, 0, 0.1, 0.1, 0.1),
        1e20: (1, 1e20, 1e20, 0, 1e20, 1e20, 1e20),
    }


def test_sensor_agreement(spark):
    """Sensor 1's two readings in hour 0 count as one hourly mean. Its two peers are constant."""
    values = [(0, 1, 10.0), (0, 1, 20.0), (1, 1, 25.0), (2, 1, 99.0)]
    values += [(hour, sensor, sensor / 10) for hour in (0, 1) for sensor in (2, 3)]
    readings = [reading(hour, pm25, sensor_id=sensor) for hour, sensor, pm25 in values]
    no_peer_reading = reading(0, station=2, location="Station 1")
    agreement_df = compute_sensor_agreement(
        clean_readings(make_df(spark, "readings_raw", [*readings, no_peer_reading]))
    )
    assert {row.sensor_id: row[2:] for row in agreement_df.collect()} == {
        1: pytest.approx((3, 2, 20, 0.25, 19.75, None)),
        2: pytest.approx((2, 2, 0.2, 10.15, 9.95, None)),
        3: pytest.approx((2, 2, 0.3, 10.1, 9.8, None)),
        20: (1, 0, None, None, None, None),
    }

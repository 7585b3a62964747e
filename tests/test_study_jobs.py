"""Tests for extracting a study, planning its backfill and exporting the processed table."""

import json
from datetime import date, datetime

import pytest

from hazemill.cli import main
from hazemill.plans.study import ARCHIVE_STUDY, PLAN_BACKFILL
from hazemill.plans.workspace import Workspace
from hazemill.settings import Settings, Study
from tests.support import (
    START,
    write_input_file,
    reading,
)

NEW_YEAR = date(2024, 1, 1)


def write_station_page(input_dir, latitudes: dict[int, float]) -> None:
    """Write one API page of stations, each with one PM2.5 sensor, to the input directory."""
    results = [
        {
            "id": station,
            "name": f"Station {station}",
            "coordinates": {"latitude": latitude, "longitude": 10.0},
            "sensors": [{"id": station * 10, "parameter": {"name": "pm25"}}],
        }
        for station, latitude in latitudes.items()
    ]
    page = {"page_id": 1, "fetched_at": START, "status": 200}
    write_input_file(
        input_dir, "location_pages", [page | {"body": json.dumps({"results": results})}]
    )


def make_study_workspace(spark, input_dir, end_date: date) -> Workspace:
    study = Study(50.0, 10.0, 5.0, NEW_YEAR, end_date)
    return Workspace(spark, Settings(str(input_dir), str(input_dir / "project"), study))


def test_study_filters_readings_by_utc_and_hours_by_local_time(spark, tmp_path):
    """At +05:30, the UTC day runs from 05:30 local time to 05:30 the next day."""
    write_station_page(tmp_path, {1: 50.0, 2: 50.0, 3: 51.0})
    readings = [reading(hour) for hour in (3, 6, 6, 8, 26, 30)]
    write_input_file(
        tmp_path,
        "readings_raw",
        [*readings, reading(9, pm25=-1.0), reading(6, station=3)],
    )
    weather = {"temperature": 20.0, "humidity": 50.0, "wind_speed": 1.0}
    write_input_file(
        tmp_path, "weather_raw", [weather | {"date": "2024-01-01", "hour": 6}]
    )

    output = make_study_workspace(spark, tmp_path, NEW_YEAR).run(ARCHIVE_STUDY)
    assert sorted(output.read("coverage").collect()) == [
        (1, "Station 1", 0, 5, 4, 2, 1, pytest.approx(100 / 12), NEW_YEAR, NEW_YEAR),
        (2, "Station 2", 0, 0, 0, 0, 0, 0, None, None),
    ]
    expected_counts = {
        "geo_radius": 2,
        "hour_spine": 24,
        "time_range_scan": 5,
        "edge_readings": 1,
    }
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts
    series_df = output.read("dense_hourly_series").select("hour", "n_readings")
    assert sorted(series_df.collect()) == [
        (3, 1),
        (4, 0),
        (5, 0),
        (6, 2),
        (7, 0),
        (8, 1),
    ]


def test_backfill_plan_lists_gaps_and_overwrites_previous_plan(spark, tmp_path):
    def make_utc_reading(hour: int, station: int) -> dict:
        row = reading(hour, pm25=None, station=station)
        return row | {"datetime": row["datetime"].replace("+05:30", "Z")}

    write_station_page(tmp_path, {1: 50.0, 2: 50.0, 3: 50.0, 4: 51.0})
    write_input_file(tmp_path, "measurement_pages", [])
    write_input_file(
        tmp_path,
        "readings_raw",
        [make_utc_reading(hour, 3) for hour in range(-5, 1500)],
    )
    workspace = make_study_workspace(spark, tmp_path, date(2024, 2, 29))
    assert workspace.run(PLAN_BACKFILL).read("plan").count() == 2

    write_input_file(
        tmp_path,
        "readings_raw",
        [reading(8), *(make_utc_reading(hour, 1) for hour in range(24, 240))],
    )
    workspace.run(PLAN_BACKFILL)
    study_end = datetime(2024, 2, 29, 23, 59, 59)
    assert sorted(
        spark.read.parquet(workspace.folder("plan-backfill", "plan")).collect()
    ) == [
        (10, 1, START, datetime(2024, 1, 1, 1, 59, 59), 2, 1),
        (10, 1, datetime(2024, 1, 1, 3), datetime(2024, 1, 1, 23, 59, 59), 21, 1),
        (10, 1, datetime(2024, 1, 11), study_end, 1200, 2),
        (20, 2, START, study_end, 1440, 2),
    ]


@pytest.mark.parametrize(
    ("flags", "missing"), [([], "preprocess"), (["--refreshed"], "refresh")]
)
def test_export_without_stored_table_reports_prerequisite_job(
    tmp_path, capsys, flags, missing
):
    assert main(["export-processed", "--output", str(tmp_path), *flags]) == 1
    assert f"'{missing}'" in capsys.readouterr().err

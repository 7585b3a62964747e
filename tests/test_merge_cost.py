"""Merging one hour into a month of data for many stations writes about one hour's worth of rows."""

import json
from datetime import timedelta

import pytest

from hazemill.plans.archive import CurrentReadingsTable
from hazemill.plans.refresh import RefreshableProcessedTable
from tests.support import START, make_df, reading, count_rows_on_disk

STATIONS = range(1, 21)
MONTH, NEXT_HOUR = range(30 * 24), [30 * 24]


def readings(hours) -> list[dict]:
    return [
        reading(hour, 60.0 + hour % 7, station)
        for hour in hours
        for station in STATIONS
    ]


def make_forecasts(hours) -> list[dict]:
    return [
        {
            "forecast_id": forecast_id,
            "model_version": "a",
            "location_id": row["location_id"],
        }
        | {
            "date": row["landed_at"].date(),
            "hour": row["landed_at"].hour,
            "issued_at": START,
        }
        | {"reg_pred": 90.0, "clf_pred": 3}
        for forecast_id, row in enumerate(readings(hours))
    ]


def measurement_pages(hours) -> list[dict]:
    def make_page(row: dict) -> dict:
        result = {
            "value": row["pm25"],
            "period": {"datetimeTo": {"local": row["datetime"]}},
        }
        page_id = (row["landed_at"] - START) // timedelta(seconds=1) + row[
            "location_id"
        ]
        fetch_metadata = {
            "page_id": page_id,
            "fetch_id": page_id,
            "fetched_at": row["landed_at"],
        }
        return (
            row
            | fetch_metadata
            | {"status": 200, "body": json.dumps({"results": [result]})}
        )

    return list(map(make_page, readings(hours)))


def count_rows_written_for_one_hour(table_dir, ingest_hours) -> int:
    ingest_hours(MONTH)
    initial_count = count_rows_on_disk(table_dir)
    assert initial_count >= len(MONTH) * len(STATIONS)
    ingest_hours(NEXT_HOUR)
    return count_rows_on_disk(table_dir) - initial_count


def test_current_readings_merge_writes_only_new_rows(spark, tmp_path):
    def ingest_hours(hours) -> None:
        batch_df = make_df(spark, "readings_raw", readings(hours))
        table = CurrentReadingsTable(spark, str(tmp_path))
        table.merge(batch_df.withColumnRenamed("landed_at", "fetched_at"))

    assert count_rows_written_for_one_hour(tmp_path, ingest_hours) == len(STATIONS)


def test_processed_table_refresh_writes_only_affected_rows(spark, tmp_path):
    def ingest_hours(hours) -> None:
        table = RefreshableProcessedTable(spark, str(tmp_path))
        table.apply(
            make_df(spark, "readings_raw", readings(hours)),
            make_df(spark, "weather_raw", []),
        )

    # Per station: the hourly totals, the monthly count, and the row whose target is now available.
    assert (
        count_rows_written_for_one_hour(tmp_path, ingest_hours) == 3 * len(STATIONS) + 1
    )

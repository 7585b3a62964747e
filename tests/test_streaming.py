"""Streams converge to the batch result regardless of arrival order, batch sizes and restarts."""

import random
from pathlib import Path

import pytest

from hazemill.errors import SettingsError
from hazemill.streaming import stations
from hazemill.streaming.hourly import HourlyAqiStream
from hazemill.streaming.stations import RiskAlertStream, StationStatusStream
from tests.support import (
    write_input_file,
    reading,
    make_workspace,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def workspace(spark, landing, tmp_path):
    return make_workspace(spark, landing, tmp_path / "project")


def drop_last_checkpoint_commit(job) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_changing_grain_of_existing_tables_raises(workspace, landing):
    write_input_file(landing, "readings_raw", [reading()])
    HourlyAqiStream(workspace, grain="day").catch_up()
    with pytest.raises(SettingsError, match="kept by day"):
        HourlyAqiStream(workspace).catch_up()


def test_resuming_existing_tables_requires_original_checkpoint(workspace, landing):
    write_input_file(landing, "readings_raw", [reading()])
    HourlyAqiStream(workspace).catch_up()
    checkpoint_dir = Path(HourlyAqiStream(workspace).folder, "checkpoint")
    backup_dir = checkpoint_dir.rename(checkpoint_dir.with_name("mislaid"))
    write_input_file(landing, "readings_raw", [reading(1)])
    with pytest.raises(SettingsError, match="another checkpoint"):
        HourlyAqiStream(workspace).catch_up()
    backup_dir.rename(checkpoint_dir)
    assert HourlyAqiStream(workspace).catch_up().count() == 2


def test_running_stream_creates_updates_and_retracts_alert(workspace, landing):
    (landing / "readings_raw.parquet").mkdir(parents=True)
    job = RiskAlertStream(workspace)
    query = job.start("100 milliseconds")
    risk_levels = []
    try:
        for pm25 in (80.0, 0.0, 0.0):
            write_input_file(landing, "readings_raw", [reading(pm25=pm25)])
            query.processAllAvailable()
            risk_levels.append([row.risk_level for row in job.result().collect()])
    finally:
        query.stop()
    assert risk_levels == [[3], [2], []]


def test_station_status_aggregates_only_last_24_hours_of_backlog(
    workspace, landing, monkeypatch
):
    original_update = stations.updated_board
    totals_row_counts = []

    def spy_update(status_df, totals_df):
        totals_row_counts.append(totals_df.count())
        return original_update(status_df, totals_df)

    monkeypatch.setattr(stations, "updated_board", spy_update)
    backlog = [
        reading(hour, float(hour), station)
        for station in (1, 2)
        for hour in range(100 * station)
    ]
    write_input_file(landing, "readings_raw", backlog)
    status_rows = (
        StationStatusStream(workspace).catch_up().orderBy("location_id").collect()
    )
    assert [(row.n_hours_24h, row.mean_pm25_24h) for row in status_rows] == [
        (24, 87.5),
        (24, 187.5),
    ]
    assert totals_row_counts == [2 * 24]

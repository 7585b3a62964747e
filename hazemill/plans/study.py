"""Jobs that extract a study area and period from the archive and plan its backfill."""

from functools import partial

from pyspark.sql.functions import when

from hazemill.operators import cleaning, coverage, hourly, stations, timeline, weather
from hazemill.operators.measurements import delivered_times
from hazemill.plans.workspace import StageOutput, Stage, Workspace
from hazemill.session import run_concurrently
from hazemill.sources import pages
from hazemill.sources.scratch import staged


def archive_study(workspace: Workspace, output: StageOutput) -> None:
    """Extract a study from the archive and write per-station coverage to `coverage`.

    Writes the stations within the radius, an hour spine for the period, and those stations'
    readings and dense hourly series. Readings are assigned to the period by their UTC instant,
    but the series uses local time. The single archive scan therefore also writes `edge_readings`,
    whose local date is within the period although their UTC instant is not.
    """
    study = workspace.settings.study
    location_pages = pages.parse_location_pages(workspace.input("location_pages"))
    all_stations = stations.current_stations(location_pages)
    dimension_tables = {
        "geo_radius": stations.nearby_stations(all_stations, study).drop("sensor_ids"),
        "hour_spine": weather.hour_spine(workspace.input("weather_raw"), study),
    }
    study_stations, spine = run_concurrently(
        output.spark,
        [partial(output.write, *item) for item in dimension_tables.items()],
    )

    period_readings = cleaning.filter_to_period_utc_or_local(
        workspace.input("readings_raw"), study
    )
    output.write_split(
        period_readings.join(study_stations, "location_id", "left_semi").select(
            *period_readings.columns
        ),
        when(cleaning.is_within_period(study), "time_range_scan").otherwise(
            "edge_readings"
        ),
        ("time_range_scan", "edge_readings"),
    )
    readings = output.read("time_range_scan")
    valid_readings = cleaning.clean_readings(
        readings.union(output.read("edge_readings"))
    )
    result_tables = {
        "dense_hourly_series": timeline.build_dense_series(
            hourly.aggregate_station_hours(valid_readings), study
        ),
        "coverage": coverage.compute_study_coverage(
            study_stations, readings, spine, study
        ),
    }
    run_concurrently(
        output.spark, [partial(output.write, *item) for item in result_tables.items()]
    )


def plan_backfill(workspace: Workspace, output: StageOutput) -> None:
    """Write the missing time ranges of the study's PM2.5 sensors to `plan`.

    An hour counts as ingested if the archive or a valid page has a row for it, whatever its value.
    """
    study = workspace.settings.study
    location_pages = pages.parse_location_pages(workspace.input("location_pages"))
    page_times = delivered_times(
        pages.parse_measurement_pages(workspace.input("measurement_pages"))
    )
    ingested_times = (
        workspace.input("readings_raw").select(*page_times.columns).union(page_times)
    )
    with staged(
        stations.study_sensors(location_pages, study).select("sensor_id", "location_id")
    ) as sensors:
        output.write(
            "plan", coverage.find_missing_ranges(sensors, ingested_times, study)
        )
    output.hand_out("plan")


ARCHIVE_STUDY = Stage(
    "archive-study",
    archive_study,
    tables=("location_pages", "readings_raw", "weather_raw"),
    settings=("study",),
)
PLAN_BACKFILL = Stage(
    "plan-backfill",
    plan_backfill,
    tables=("location_pages", "measurement_pages", "readings_raw"),
    settings=("study",),
)

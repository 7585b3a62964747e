"""Check physical plan properties that determine performance on large tables."""

import re

import pytest

from hazemill.operators import series
from hazemill.plans.preprocess import PREPROCESS
from hazemill.plans.workspace import Workspace
from hazemill.queries import evaluation, exploration, ingest, preparation, timelines
from hazemill.sources.tables import read_table
from tests.support import get_data_dir, make_workspace


@pytest.fixture
def final_plan(spark, capsys):
    """Yield a function that runs a query and returns its executed plan without AQE's initial plans."""

    def explain(query) -> str:
        df = query(spark, get_data_dir("sf0.001"))
        df.collect()
        df.explain()
        plan_lines, initial_plan_indent = [], None
        for line in capsys.readouterr().out.splitlines():
            if initial_plan_indent is not None and line[
                : initial_plan_indent + 1
            ].strip(" :"):
                initial_plan_indent = None
            if initial_plan_indent is None and "== Initial Plan ==" in line:
                initial_plan_indent = line.index("+- == Initial")
            if initial_plan_indent is None:
                plan_lines.append(line)
        return "\n".join(plan_lines)

    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_table_scans(table: str, plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "query", [preparation.merge_weather, preparation.approx_weather_fill]
)
def test_median_imputation_reuses_input_shuffle(final_plan, query):
    plan = final_plan(query)
    assert len(find_table_scans("readings_raw", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_sensor_agreement_uses_single_scan_and_no_window(final_plan):
    plan = final_plan(timelines.sensor_agreement)
    assert len(find_table_scans("readings_raw", plan)) == 1
    assert not re.search("Window|Cartesian|NestedLoop", plan)


def test_sliced_series_scans_input_once(final_plan):
    def build_sliced_series(spark, data_dir):
        return series.build_series_from_readings(
            read_table(spark, data_dir, "readings_raw"), slice_rows=200
        )

    assert len(find_table_scans("readings_raw", final_plan(build_sliced_series))) == 1


def test_slice_assignment_avoids_shuffle_join(spark, final_plan):
    def build_sliced_series(spark, data_dir):
        return series.build_series_from_readings(
            read_table(spark, data_dir, "readings_raw"), slice_rows=200
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin|NestedLoop", final_plan(build_sliced_series)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_preprocessing_skewed_station_scans_readings_once(spark, tmp_path, monkeypatch):
    readings_df = spark.range(series.SLICE_ROWS + 20_000).selectExpr(
        "concat(date'2024-01-01' + int(id % 300), 'T', 10 + id div 300 % 10, ':00:00Z') datetime",
        "1L location_id",
        "string(id div 3000) location",
        "6.9D latitude",
        "79.9D longitude",
        "1L sensor_id",
        "double(id % 90) pm25",
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = {
        "readings_raw": readings_df.mapInArrow(count_rows_read, readings_df.schema),
        "weather_raw": read_table(spark, get_data_dir("sf0.001"), "weather_raw"),
    }
    monkeypatch.setattr(Workspace, "input", lambda _, name: tables[name])
    make_workspace(spark, get_data_dir("sf0.001"), tmp_path).run(PREPROCESS)
    assert rows_read.value == readings_df.count()


def test_cleaning_filter_is_pushed_down_and_columns_are_pruned(final_plan):
    [scan] = find_table_scans("readings_raw", final_plan(exploration.hourly_pattern))
    assert "LessThanOrEqual(pm25,500.0)" in scan
    assert "sensor_id" not in scan and "landed_at" not in scan


def test_study_period_filter_is_pushed_down(final_plan):
    [scan] = find_table_scans("readings_raw", final_plan(ingest.time_range_scan))
    assert "GreaterThanOrEqual(datetime,2022-12-31)" in scan


@pytest.mark.parametrize("query", [ingest.flatten_measurements, ingest.list_sensors])
def test_page_json_is_parsed_once(final_plan, query):
    assert final_plan(query).count("from_json(") == 1


def test_prediction_timeline_applies_limit_before_shuffle(final_plan):
    assert re.search(
        r"WindowGroupLimit .*336, Partial", final_plan(evaluation.prediction_timeline)
    )

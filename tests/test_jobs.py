"""Tests for pipeline stages, persisted outputs, resume behaviour and the CLI."""

import json
import shutil
from dataclasses import replace

import pytest

from hazemill.cli import main
from hazemill.plans import intake
from hazemill.plans.preprocess import PREPROCESS
from tests.support import (
    read_csv_rows,
    write_input_file,
    reading,
    read_shared_table,
    make_workspace,
)


def test_new_input_replaces_completed_stage_output(spark, tmp_path):
    workspace = make_workspace(spark, tmp_path, tmp_path / "project")
    for n_files in (1, 2):
        write_input_file(tmp_path, "readings_raw", [reading()])
        workspace.resume(intake.EXPORT_CSV)
        assert workspace.output_of("export-csv").read("readings").count() == n_files
    assert workspace.run(intake.EXPORT_CSV).read("readings").count() == 2
    assert len(read_csv_rows(workspace.folder("export-csv", "readings"))) == 2
    reader = spark.read.options(header=True, recursiveFileLookup=True)
    assert reader.csv(workspace.folder("export-csv")).count() == 2


def test_resume_reruns_stage_with_missing_output_table(spark, tmp_path):
    write_input_file(tmp_path, "readings_raw", [reading()])
    workspace = make_workspace(spark, tmp_path, tmp_path / "project")
    shutil.rmtree(workspace.run(intake.VALIDATE_READINGS).path("sensors"))
    assert workspace.resume(intake.VALIDATE_READINGS).read("sensors").count() == 1


def test_missing_weather_date_hour_and_season_are_derived_from_timestamp(
    spark, tmp_path
):
    july_offset_hours = 24 * 190
    write_input_file(
        tmp_path,
        "readings_raw",
        [reading(july_offset_hours + hours) for hours in range(100)],
    )
    write_input_file(
        tmp_path,
        "weather_raw",
        read_shared_table("weather_raw").drop(["date", "hour", "season"]),
    )
    output = make_workspace(spark, tmp_path, tmp_path / "project").run(PREPROCESS)
    assert output.read("processed").filter("season_encoded = 2").count() > 40


@pytest.mark.parametrize(
    ("option", "value", "complaint"),
    [
        ("--first-date", "2030-01-01", "ends before it starts"),
        ("--latitude", "91", "not on the globe"),
        ("--max-depth", "40", "from 1 to 30"),
        ("--regressor-split-features", "half", "'half' is not"),
    ],
)
def test_cli_rejects_invalid_settings(capsys, option, value, complaint):
    with pytest.raises(SystemExit):
        main(["run", option, value])
    assert complaint in capsys.readouterr().err

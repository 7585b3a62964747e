"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from hazemill.errors import MissingColumnsError, MissingInputError, SettingsError
from hazemill.plans import (
    archive,
    end_to_end,
    evaluate,
    experiments,
    intake,
    map_report,
    predict,
)
from hazemill.plans.collect import COLLECT
from hazemill.plans.explore import EXPLORE
from hazemill.plans.export import EXPORT_PROCESSED, EXPORT_REFRESHED
from hazemill.plans.preprocess import PREPROCESS, PREPROCESS_COLLECTED
from hazemill.plans.refresh import RefreshableProcessedTable
from hazemill.plans.study import ARCHIVE_STUDY, PLAN_BACKFILL
from hazemill.plans.train import TRAIN
from hazemill.plans.workspace import StageOutput, Stage, Workspace
from hazemill.queries.catalog import get_named_queries
from hazemill.session import start_session
from hazemill.settings import Corrections, ForestSettings, Settings, Study
from hazemill.sources import csv
from hazemill.sources.versioned import PARTITION_FORMATS
from hazemill.streaming.collect import CollectStream
from hazemill.streaming.forecasts import ForecastErrorStream, ScenarioStream
from hazemill.streaming.hourly import HourlyAqiStream, WeatherMergeStream
from hazemill.streaming.stations import RiskAlertStream, StationStatusStream

STAGES = (
    COLLECT,
    PREPROCESS,
    EXPLORE,
    TRAIN,
    evaluate.EVALUATE,
    map_report.MAP_REPORT,
    map_report.MAP_LAYERS,
    evaluate.CROSS_VALIDATE,
    predict.SCORE_SCENARIOS,
    experiments.TRAIN_NEXT_DAY_RISK,
    experiments.TRAIN_BOOSTED,
    experiments.BACKTEST,
    intake.QUARANTINE_PAGES,
    intake.VALIDATE_READINGS,
    intake.IMPORT_CSV,
    intake.EXPORT_CSV,
    EXPORT_PROCESSED,
    ARCHIVE_STUDY,
    PLAN_BACKFILL,
)
# Stage -> (flag that selects an alternate source, stage to run instead, help text).
ALTERNATE_SOURCES = {
    PREPROCESS: (
        "--collected",
        PREPROCESS_COLLECTED,
        "take the collect stage's readings instead of the archive",
    ),
    EXPORT_PROCESSED: (
        "--refreshed",
        EXPORT_REFRESHED,
        "take the table that 'refresh' keeps",
    ),
}
STREAMS = {
    job.name: job
    for job in (
        CollectStream,
        HourlyAqiStream,
        WeatherMergeStream,
        StationStatusStream,
        RiskAlertStream,
        ForecastErrorStream,
        ScenarioStream,
    )
}
SETTING_GROUPS = {"study": Study, "corrections": Corrections, "forest": ForestSettings}
PREVIEW_ROWS = 3

Command = Callable[[Workspace, argparse.Namespace], dict]


def _summarize_output(output: StageOutput) -> dict:
    return {
        "tables": {name: output.path(name) for name in output.tables},
        "report": output.report,
    }


def _run_all(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Run the six stages from landed pages to the map report, skipping completed ones."""
    return {
        name: _summarize_output(output)
        for name, output in end_to_end.run_all(workspace).items()
    }


def _run_stage(workspace: Workspace, options: argparse.Namespace) -> dict:
    return _summarize_output(workspace.run(options.stage))


def _show_stage(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Show a stage's current table paths and its report."""
    output = workspace.output_of(options.name)
    if options.preview:
        return {
            "rows": [
                row.asDict() for row in output.read(options.preview).take(PREVIEW_ROWS)
            ]
        }
    return _summarize_output(output)


def _export_table(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Export a stage's stored table as CSV, overwriting the previous export."""

    def write_export(workspace: Workspace, output: StageOutput) -> None:
        df = workspace.output_of(options.name).read(options.table)
        output.write_csv(options.table, csv.serialize_nested_columns(df))
        output.hand_out(options.table)

    return _summarize_output(
        workspace.run(Stage(f"exports/{options.name}", write_export))
    )


def _forecast(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Forecast the next day for every station with the saved regressor."""
    return {"rows": predict.update_forecasts(workspace).count()}


def _upsert(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Upsert readings from the landed pages into the stored archive."""
    return {"rows": archive.upsert_readings(workspace).count()}


def _refresh(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Update the refreshable processed table, treating the input readings as one new batch."""
    table = RefreshableProcessedTable(workspace.spark, workspace.folder("refreshed"))
    table.apply(workspace.input("readings_raw"), workspace.input("weather_raw"))
    return {"rows": table.read().count()}


def _stream(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Run a streaming job over the files that have landed since its last run."""
    job = STREAMS[options.name](workspace, options.files_per_batch, options.grain)
    job.start(options.every).awaitTermination()
    return {"folder": job.folder, "rows": job.result().count()}


def _run_query(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Run a named query and write its result."""

    def write_result(workspace: Workspace, output: StageOutput) -> None:
        query = get_named_queries()[options.name]
        settings = workspace.settings
        if "study" in inspect.signature(query).parameters:
            query = partial(query, study=settings.study)
        elif settings.study != Study():
            raise SettingsError(
                f"The query {options.name} takes no centre, radius or dates"
            )
        result_df = query(workspace.spark, settings.input_dir)
        if options.csv:
            output.write_csv(options.name, csv.serialize_nested_columns(result_df))
        else:
            output.write(options.name, result_df)

    return _summarize_output(
        workspace.run(Stage(f"queries/{options.name}", write_result))
    )


def _add_settings_arguments(parser: argparse.ArgumentParser, group: str) -> None:
    arg_group = parser.add_argument_group(group, inspect.getdoc(SETTING_GROUPS[group]))
    for setting in fields(SETTING_GROUPS[group]):
        flag = f"--{setting.name.replace('_', '-')}"
        if setting.type is bool:
            arg_group.add_argument(flag, action="store_true")
        else:
            parse = date.fromisoformat if setting.type is date else setting.type
            arg_group.add_argument(
                flag, type=parse, default=setting.default, help="(%(default)s)"
            )


def _parse_settings(options: argparse.Namespace) -> Settings:
    def build_group(group_cls: type):
        names = [
            setting.name for setting in fields(group_cls) if setting.name in options
        ]
        return group_cls(**{name: getattr(options, name) for name in names})

    groups = {
        group: build_group(group_cls) for group, group_cls in SETTING_GROUPS.items()
    }
    return Settings(options.input, options.output, **groups)


def _add_command(
    commands,
    name: str,
    command: Command,
    described_by: Callable | None = None,
    settings: Iterable[str] = (),
) -> argparse.ArgumentParser:
    description = inspect.getdoc(described_by or command)
    parser = commands.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=command)
    parser.add_argument(
        "--input", default="data", help="folder of input tables (%(default)s)"
    )
    parser.add_argument(
        "--output", default="outputs", help="project folder (%(default)s)"
    )
    for group in settings:
        _add_settings_arguments(parser, group)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand accepts only the settings that affect it."""
    parser = argparse.ArgumentParser(
        prog="hazemill", description="Air-quality analytics on Spark."
    )
    add_command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND")
    )

    add_command("run", _run_all, settings=SETTING_GROUPS)
    for stage in STAGES:
        stage_parser = add_command(stage.name, _run_stage, stage.work, stage.settings)
        if stage in ALTERNATE_SOURCES:
            flag, alternate_stage, help_text = ALTERNATE_SOURCES[stage]
            stage_parser.add_argument(
                flag,
                dest="stage",
                action="store_const",
                const=alternate_stage,
                help=help_text,
            )
        stage_parser.set_defaults(stage=stage)
    add_command("forecast", _forecast)
    add_command("upsert", _upsert, settings=("study",))
    add_command("refresh", _refresh)

    stream = add_command("stream", _stream, settings=("study",))
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running, with a batch interval such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--grain", choices=PARTITION_FORMATS, default="month")

    query = add_command("query", _run_query, settings=("study",))
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )

    export = add_command("export-table", _export_table)
    export.add_argument("name", choices=[stage.name for stage in STAGES])
    export.add_argument("table", help="such as 'processed' of the preprocess stage")

    show = add_command("show", _show_stage)
    show.add_argument("name", choices=[stage.name for stage in STAGES])
    show.add_argument(
        "--preview", metavar="TABLE", help="show a few rows of one table instead"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, print its summary as JSON, and return the exit status."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        settings = _parse_settings(options)
    except SettingsError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hazemill").setLevel(logging.INFO)

    try:
        summary = options.command(Workspace(start_session(), settings), options)
    except (MissingInputError, MissingColumnsError, SettingsError) as error:
        print(f"hazemill: {error}", file=sys.stderr)
        return 1
    print(json.dumps(summary, indent=2, ensure_ascii=False, default=str))
    return 0

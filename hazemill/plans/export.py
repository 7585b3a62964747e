"""Export a processed table as CSV, along with its column profile and feature completeness."""

from functools import partial

from pyspark.sql import DataFrame

from hazemill.columns import PROCESSED_COLUMNS
from hazemill.errors import MissingInputError
from hazemill.operators import features, quality
from hazemill.plans.preprocess import PREPROCESS
from hazemill.plans.refresh import RefreshableProcessedTable
from hazemill.plans.workspace import StageOutput, Stage, Workspace
from hazemill.session import run_concurrently
from hazemill.settings import Corrections


def export_processed(workspace: Workspace, output: StageOutput) -> None:
    """Export the stored processed table as CSV, with its profile and feature completeness.

    Overwrites the `processed`, `profile` and `feature_completeness` folders in `export-processed`.
    The table is exported as stored, without reading any raw input.
    """
    preprocess_output = workspace.output_of(PREPROCESS.name)
    _write_export(
        output,
        *map(preprocess_output.read, ("processed", "profile", "feature_completeness")),
    )


def export_refreshed(workspace: Workspace, output: StageOutput) -> None:
    """Export the table maintained by `refresh`, in the same format as `export_processed`.

    Feature completeness includes filtered-out rows, so it is computed from the stored totals.
    """
    folder = workspace.folder("refreshed")
    table = RefreshableProcessedTable(workspace.spark, folder)
    if not table.version:
        raise MissingInputError(f"No processed table in {folder}: run 'refresh' first")
    processed = table.read().select(*PROCESSED_COLUMNS)
    weather = workspace.input("weather_raw")
    unfiltered_features = features.build_features_from_means(
        table.hourly_means(), weather, Corrections()
    )
    _write_export(
        output,
        processed,
        quality.profile_numeric_columns(processed),
        quality.compute_feature_completeness(unfiltered_features),
    )


def _write_export(
    output: StageOutput,
    processed: DataFrame,
    profile: DataFrame,
    completeness: DataFrame,
) -> None:
    """Write all three tables as CSV, replacing the previous export only once all are written."""
    tables = {
        "processed": processed,
        "profile": profile,
        "feature_completeness": completeness,
    }
    run_concurrently(
        output.spark, [partial(output.write_csv, *item) for item in tables.items()]
    )
    for name in tables:
        output.hand_out(name)


EXPORT_PROCESSED = Stage("export-processed", export_processed, after=(PREPROCESS.name,))
EXPORT_REFRESHED = Stage("export-processed", export_refreshed)

"""Jobs that quarantine invalid input and import or export readings as CSV."""

from pyspark.sql.functions import col, when

from hazemill.columns import READING_COLUMNS
from hazemill.operators import cleaning
from hazemill.plans.workspace import StageOutput, Stage, Workspace
from hazemill.sources import csv, pages


def quarantine_pages(workspace: Workspace, output: StageOutput) -> None:
    """Write rejected pages with their rejection reasons and bodies, so they can be refetched."""
    rejected_pages = pages.collect_rejected_pages(
        pages.parse_location_pages(workspace.input("location_pages")),
        pages.parse_measurement_pages(workspace.input("measurement_pages")),
    )
    output.write("quarantine", rejected_pages)


def validate_readings(workspace: Workspace, output: StageOutput) -> None:
    """Write per-sensor validation counts for the archive and quarantine readings that fail."""
    table_builders = {
        "sensors": cleaning.account_by_sensor,
        "quarantine": cleaning.dropped_readings,
    }
    output.write_derived(workspace.input("readings_raw"), table_builders)


def import_csv(workspace: Workspace, output: StageOutput) -> None:
    """Parse input CSV lines into typed records and quarantine the raw text of invalid lines."""
    is_invalid = ~col("is_valid")
    parsed = csv.parse_reading_lines(workspace.input("export_lines"))
    records = output.write(
        "records", parsed.withColumn("line", when(is_invalid, col("line")))
    )
    output.write(
        "quarantine", records.filter(is_invalid).select("file_id", "line_no", "line")
    )


def export_csv(workspace: Workspace, output: StageOutput) -> None:
    """Overwrite `export-csv/readings` with the archive as CSV files that round-trip losslessly."""
    output.write_csv(
        "readings", workspace.input("readings_raw").select(*READING_COLUMNS)
    )
    output.hand_out("readings")


QUARANTINE_PAGES = Stage(
    "quarantine-pages", quarantine_pages, tables=("location_pages", "measurement_pages")
)
VALIDATE_READINGS = Stage(
    "validate-readings", validate_readings, tables=("readings_raw",)
)
IMPORT_CSV = Stage("import-csv", import_csv, tables=("export_lines",))
EXPORT_CSV = Stage("export-csv", export_csv, tables=("readings_raw",))

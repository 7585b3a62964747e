"""Test helpers for building small inputs and comparing results."""

import csv
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill.plans.workspace import Workspace
from hazemill.queries import sql
from hazemill.settings import ForestSettings, Settings
from hazemill.sources.commits import CommitLog
from hazemill.sources.schemas import TABLES

START = datetime(2024, 1, 1)
SMALL_FOREST = ForestSettings(trees=7, max_depth=6)


def get_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor such as `sf0.001`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"Set TEST_DATA_DIR to the folder that holds {scale}")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_workspace(
    spark: SparkSession, input_dir: str | Path, output_dir: Path
) -> Workspace:
    """Create a workspace configured to train small random forests."""
    return Workspace(
        spark, Settings(str(input_dir), str(output_dir), forest=SMALL_FOREST)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(name: str, version: int | None = None) -> Iterator[None]:
    """Simulate a crash after a stage or table's data is written but before it is committed."""
    original_publish = CommitLog.publish

    def publish_or_crash(log: CommitLog, entry: dict) -> None:
        if log.root.endswith(f"/{name}") and version in (None, log.version + 1):
            raise SimulatedCrash(name)
        original_publish(log, entry)

    with mock.patch.object(CommitLog, "publish", publish_or_crash):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def plans_written_to(folder: Path) -> Iterator[list[str]]:
    """Capture the physical plans of Parquet writes under `folder` while the context is active."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        if Path(path).is_relative_to(folder):
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def reading(
    hours: float = 0, pm25: float | None = 20.0, station: int = 1, **changes
) -> dict:
    """Build a valid raw reading `hours` after the start of 2024; `changes` overrides fields."""
    timestamp = START + timedelta(hours=hours)
    return {
        "datetime": f"{timestamp.isoformat()}+05:30",
        "location_id": station,
        "location": f"Station {station}",
        "latitude": 6.9,
        "longitude": 79.9,
        "sensor_id": station * 10,
        "pm25": pm25,
        "landed_at": timestamp,
    } | changes


def _to_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    ddl = TABLES.get(schema, schema)
    column_names = StructType.fromDDL(ddl).names
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, ddl), ddl)


def write_input_file(
    folder: Path, table: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append one Parquet file to an input table."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _to_arrow_table(rows, TABLES[table])
    )
    name = f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(arrow_table, folder / name)
    (folder / name).rename(table_dir / name)


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet part files under `folder`, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


def read_csv_rows(folder: str | Path) -> list[dict]:
    """Read all CSV files in `folder` with the standard library's CSV reader."""
    rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_shared_table(name: str, scale: str = "sf0.001") -> pa.Table:
    """Read a shared test table as an Arrow table."""
    return pq.read_table(Path(get_data_dir(scale), f"{name}.parquet"))


def run_reference_sql(name: str, folder: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                conn.register("loaded", pq.read_table(path))
                conn.execute(f"CREATE TABLE {table} AS SELECT * FROM loaded")
        return conn.sql(sql.build_statement(name)).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as a list of dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        "nested"
        if pa.types.is_nested(data_type)
        else str(data_type).removeprefix("large_")
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [
        (field.name, _normalize_type(field.type)) for field in actual_table.schema
    ] == [(field.name, _normalize_type(field.type)) for field in expected_table.schema]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"

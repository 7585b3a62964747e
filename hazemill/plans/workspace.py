"""Stage execution and management of stage inputs and outputs.

Each stage run writes to a new directory under `output_dir/STAGE` and is committed atomically on
completion. A rerun therefore replaces all of a stage's outputs at once, and an interrupted run
leaves the previous outputs current.
"""

import hashlib
import json
import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from hazemill.errors import MissingInputError
from hazemill.session import run_concurrently
from hazemill.settings import Settings
from hazemill.sources import csv, files
from hazemill.sources.commits import CommitLog
from hazemill.sources.tables import read_table, compute_table_fingerprint

logger = logging.getLogger(__name__)


@dataclass
class StageOutput:
    """The tables, model files and report produced by a single stage run."""

    spark: SparkSession
    folder: str
    basis: str
    tables: dict[str, dict] = field(default_factory=dict)
    report: dict = field(default_factory=dict)
    model_files: list[str] = field(default_factory=list)

    def path(self, name: str) -> str:
        """Return the storage path of a table or model from this run."""
        metadata = self.tables.get(name, {})
        base_dir = (
            posixpath.dirname(self.folder)
            if metadata.get("handed_out")
            else self.folder
        )
        return files.join(base_dir, metadata.get("path", name))

    def has(self, name: str) -> bool:
        """Return whether this run wrote the named table and it still exists."""
        return name in self.tables and files.FileSystemClient(
            self.spark, self.folder
        ).exists(self.path(name))

    def is_whole(self) -> bool:
        """Return whether all tables and model files from this run still exist."""
        paths = map(self.path, [*self.tables, *self.model_files])
        return all(map(files.FileSystemClient(self.spark, self.folder).exists, paths))

    def save(
        self, name: str, save_fn: Callable[[SparkSession, str], Sequence[str]]
    ) -> None:
        """Save a model using `save_fn`, which returns the paths required to load it."""
        paths = save_fn(self.spark, self.path(name))
        self.model_files += [path.removeprefix(f"{self.folder}/") for path in paths]

    def read(self, name: str) -> DataFrame:
        """Read a stored table using the schema it was written with."""
        path = self.path(name)
        if not self.has(name):
            raise MissingInputError(
                f"The stored table '{name}' is missing: nothing at {path}"
            )
        metadata = self.tables[name]
        if metadata["format"] == "csv":
            return csv.read_csv(self.spark, path, metadata["schema"])
        return self.spark.read.schema(metadata["schema"]).parquet(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame over the written files."""
        df.write.parquet(self.path(name))
        return self._record(name, df, "parquet", name)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV with a header and return a DataFrame over the written files."""
        csv.write_csv(df, self.path(name))
        return self._record(name, df, "csv", name)

    def hand_out(self, name: str) -> None:
        """Move a completed table to `output_dir/STAGE/NAME`, a stable path for external tools.

        Any previous version is moved to `_replaced`, which Spark and Hadoop readers ignore.
        """
        fs = files.FileSystemClient(self.spark, self.folder)
        stage_dir, run_name = posixpath.split(self.folder)
        stable_path = files.join(stage_dir, name)
        if fs.exists(stable_path):
            fs.move(
                stable_path,
                files.join(stage_dir, "_replaced", f"{name}-before-{run_name}"),
            )
        fs.move(self.path(name), stable_path)
        self.tables[name]["handed_out"] = True

    def write_split(
        self, df: DataFrame, partition_col: Column, names: Sequence[str]
    ) -> None:
        """Write several tables in one pass; `partition_col` routes each row to one of `names`."""
        df.withColumn("table", partition_col).write.partitionBy("table").parquet(
            self.path("rows")
        )
        for name in names:
            path = f"rows/table={name}"
            files.FileSystemClient(self.spark, self.folder).make_folder(self.path(path))
            self._record(name, df, "parquet", path)

    def write_derived(
        self,
        source_df: DataFrame,
        transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> None:
        """Derive several tables from one stored table and write them concurrently."""

        def write_table(name: str) -> None:
            self.write(name, transforms[name](source_df))

        run_concurrently(
            self.spark, [partial(write_table, name) for name in transforms]
        )

    def _record(
        self, name: str, df: DataFrame, file_format: str, path: str
    ) -> DataFrame:
        schema = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
        self.tables[name] = {"path": path, "format": file_format, "schema": schema}
        return self.read(name)


@dataclass(frozen=True)
class Stage:
    """A pipeline job and its dependencies: input tables, upstream stages and settings."""

    name: str
    work: Callable[["Workspace", StageOutput], None]
    tables: tuple[str, ...] = ()
    after: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


@dataclass(frozen=True)
class Workspace:
    """Runs stages against a project's input and output directories."""

    spark: SparkSession
    settings: Settings

    def input(self, table_name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.settings.input_dir, table_name)

    def folder(self, *parts: str) -> str:
        """Build a path under the output directory."""
        return files.join(self.settings.output_dir, *parts)

    def output_of(self, stage_name: str) -> StageOutput:
        """Return a stage's latest completed output, or raise `MissingInputError` if none exists."""
        output = self._latest(stage_name)
        if output is None:
            raise MissingInputError(
                f"No finished output in {self.folder(stage_name)}: run the '{stage_name}' stage first"
            )
        return output

    def run(self, stage: Stage) -> StageOutput:
        """Run a stage and commit its outputs, superseding any previous run."""
        return self._run(stage, self._basis(stage))

    def resume(self, stage: Stage) -> StageOutput:
        """Run a stage unless it has already completed with the same inputs and settings."""
        fingerprint = self._basis(stage)
        latest_output = self._latest(stage.name)
        if latest_output is not None and latest_output.basis == fingerprint:
            logger.info("%s: up to date", stage.name)
            return latest_output
        return self._run(stage, fingerprint)

    def _run(self, stage: Stage, fingerprint: str) -> StageOutput:
        commit_log = CommitLog(self.spark, self.folder(stage.name))
        run_dir = commit_log.new_folder()
        output = StageOutput(self.spark, run_dir.path, fingerprint)
        logger.info("%s: writing to %s", stage.name, run_dir.path)
        stage.work(self, output)
        manifest = {
            "tables": output.tables,
            "report": output.report,
            "models": output.model_files,
        }
        commit_log.publish({"folder": run_dir.name, "basis": fingerprint, **manifest})
        logger.info("%s: finished %s", stage.name, json.dumps(output.report))
        return output

    def _latest(self, stage_name: str) -> StageOutput | None:
        """Return the latest committed run, or None if it or any of its outputs is missing."""
        entry = CommitLog(self.spark, self.folder(stage_name)).entry
        if entry is None:
            return None
        run_dir = self.folder(stage_name, entry["folder"])
        manifest = entry["tables"], entry["report"], entry.get("models", [])
        output = StageOutput(self.spark, run_dir, entry["basis"], *manifest)
        return output if output.is_whole() else None

    def _basis(self, stage: Stage) -> str:
        """Compute a fingerprint of the stage's dependencies, failing fast on any missing input."""
        input_dir = self.settings.input_dir
        dependencies = [
            *(
                compute_table_fingerprint(self.spark, input_dir, name)
                for name in stage.tables
            ),
            *(self.output_of(name).basis for name in stage.after),
            *(repr(getattr(self.settings, name)) for name in stage.settings),
        ]
        return hashlib.sha256(json.dumps(dependencies).encode()).hexdigest()

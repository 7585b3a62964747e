"""Tests for versioned tables and the two batch jobs that merge into them."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hazemill.plans.archive import upsert_readings
from hazemill.sources import scratch

SCHEMA = "id int, value string"


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def list_written_partitions(root: Path, version: int) -> set[str]:
    return {
        path.name.removeprefix("part=") for path in root.glob(f"v{version}-*/part=*")
    }


def test_staged_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = scratch.ensure_checkpoint_folder(spark).removeprefix("file:")
    with scratch.staged(spark.range(3)) as staged_df:
        staged_files = [
            Path(path.removeprefix("file://")) for path in staged_df.inputFiles()
        ]
        assert staged_df.count() == 3 and all(
            path.is_relative_to(checkpoint_dir) for path in staged_files
        )
    assert not any(path.exists() for path in staged_files)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )

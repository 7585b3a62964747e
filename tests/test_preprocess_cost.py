"""Tasks that build the processed table are sized by row count."""

import pyarrow.parquet as pq

from hazemill.operators import series
from hazemill.plans.preprocess import PREPROCESS
from tests.support import write_input_file, reading, make_workspace


def test_highly_compressible_input_respects_max_rows_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(series, "MAX_ROWS_PER_TASK", 1000)
    readings = [
        reading(hour, station=station) for station in range(100) for hour in range(100)
    ]
    write_input_file(tmp_path, "readings_raw", readings)
    write_input_file(tmp_path, "weather_raw", [])
    make_workspace(spark, tmp_path, tmp_path / "project").run(PREPROCESS)
    output_files = tmp_path.rglob("table=processed/*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in output_files]
    assert sum(row_counts) == 100 * 52 and max(row_counts) <= 1000

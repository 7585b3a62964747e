"""The size of the sensor network over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    month,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
    year,
)

# A theta sketch of 2^15 entries is exact up to that many values and within about 0.6% beyond.
SKETCH_LOG_ENTRIES = 15


def _approx_distinct_count(*columns: str) -> Column:
    """Estimate the distinct count of `columns`. Row order and duplicates do not affect it."""
    sketch = theta_sketch_agg(xxhash64(*columns), SKETCH_LOG_ENTRIES)
    return theta_sketch_estimate(sketch)


def estimate_network_activity(clean: DataFrame) -> DataFrame:
    """Count clean readings per month, and estimate distinct stations, sensors and sensor hours."""
    return clean.groupBy(year("date").alias("year"), month("date").alias("month")).agg(
        count("*").alias("n_readings"),
        _approx_distinct_count("location_id").alias("n_stations"),
        _approx_distinct_count("sensor_id").alias("n_sensors"),
        _approx_distinct_count("sensor_id", "date", "hour").alias("n_sensor_hours"),
    )

"""Sensor agreement metrics, used to find sensors that distort their station's hourly mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from hazemill.columns import STATION_HOUR_KEY
from hazemill.functions.numeric import NANOS_PER_UNIT, pearson_corr, to_nanos
from hazemill.operators.hourly import aggregate_totals


def compute_sensor_agreement(clean: DataFrame) -> DataFrame:
    """Compare each sensor's hourly means with the mean of the other sensors at its station.

    `n_compared` is how many of the sensor's `n_hours` have peer data. Metrics cover only those
    hours and are null if there are none; the correlation is also null if either series is constant.

    The peer mean is derived from the station total minus the sensor's own value, which avoids a
    pairwise self-join. Totals use fixed-point units of 1e-9, so the subtraction is exact.
    """
    sensor_hourly = aggregate_totals(
        clean, [*STATION_HOUR_KEY, "sensor_id"]
    ).withColumn("nanos", to_nanos(col("pm25_sum") / col("n_readings")))
    station_totals = sensor_hourly.groupBy(*STATION_HOUR_KEY).agg(
        F.sum(col("nanos").cast("decimal(18,0)")).alias("station_nanos"),
        (count("*") - 1).alias("n_peers"),
    )
    peer_nanos = F.round(try_divide(col("station_nanos") - col("nanos"), "n_peers"))
    sensor_mean = col("value")
    peer_mean = col("peer")
    return (
        sensor_hourly.join(station_totals, list(STATION_HOUR_KEY))
        .select(
            "location_id",
            "sensor_id",
            when(col("n_peers") > 0, col("nanos") / NANOS_PER_UNIT).alias("value"),
            (peer_nanos.cast("double") / NANOS_PER_UNIT).alias("peer"),
        )
        .groupBy("location_id", "sensor_id")
        .agg(
            count("*").alias("n_hours"),
            count(peer_mean).alias("n_compared"),
            avg(sensor_mean).alias("mean_pm25"),
            avg(peer_mean).alias("peer_pm25"),
            avg(F.abs(sensor_mean - peer_mean)).alias("mean_abs_diff"),
            pearson_corr(sensor_mean, peer_mean).alias("correlation"),
        )
    )

"""Validation of raw readings, and reporting on rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when

from hazemill.columns import READING_COLUMNS
from hazemill.functions import timestamps
from hazemill.functions.numeric import all_of, null_to_false, is_finite, is_present
from hazemill.settings import Study

# Inclusive range of concentrations in µg/m³ that a working sensor can report.
PM25_RANGE = (0, 500)


def reading_validation_rules() -> dict[str, Column]:
    """Return the rules a reading must pass, in priority order and keyed by rejection reason."""
    has_location = (
        col("location").isNotNull()
        & is_finite(col("latitude"))
        & is_finite(col("longitude"))
    )
    return {
        "missing": is_present(col("pm25")),
        "out_of_range": col("pm25").between(*PM25_RANGE),
        "bad_time": timestamps.is_valid_timestamp(col("datetime")),
        "no_place": has_location,
    }


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with their local date and hour. Duplicates are kept."""
    return readings.filter(all_of(reading_validation_rules().values())).select(
        timestamps.local_date(col("datetime")).alias("date"),
        timestamps.written_hour(col("datetime")).alias("hour"),
        *(name for name in READING_COLUMNS if name != "datetime"),
    )


def _with_rejection_reason(readings: DataFrame) -> DataFrame:
    failures = [
        when(~null_to_false(rule), reason)
        for reason, rule in reading_validation_rules().items()
    ]
    return readings.withColumn("reason", coalesce(*failures))


def dropped_readings(readings: DataFrame) -> DataFrame:
    """Return the rejected readings unchanged, with the first failed rule as `reason`."""
    return _with_rejection_reason(readings).filter(col("reason").isNotNull())


def account_by_sensor(readings: DataFrame) -> DataFrame:
    """Count each sensor's readings by validation outcome: a rejection reason, or clean."""
    reason = col("reason")
    return (
        _with_rejection_reason(readings)
        .groupBy("location_id", "sensor_id")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(reason == name).alias(f"n_{name}")
                for name in reading_validation_rules()
            ),
            count_if(reason.isNull()).alias("n_clean"),
        )
    )


def is_within_period(study: Study) -> Column:
    """Check whether a reading's UTC time is in the study period. Null for an invalid timestamp."""
    return timestamps.is_utc_date_between(
        col("datetime"), study.first_date, study.last_date
    )


def filter_to_period(readings: DataFrame, study: Study) -> DataFrame:
    """Return the raw readings whose UTC time is in the study period, adding it as `utc_time`."""
    return _prefilter_to_period(readings, study).filter(is_within_period(study))


def filter_to_period_utc_or_local(readings: DataFrame, study: Study) -> DataFrame:
    """Like `filter_to_period`, but also keep readings that are in the period only by local time."""
    datetime_str = col("datetime")
    local_date_in_period = timestamps.is_local_date_between(
        datetime_str, study.first_date, study.last_date, margin_days=0
    )
    in_local_period = local_date_in_period & timestamps.is_valid_timestamp(datetime_str)
    return _prefilter_to_period(readings, study).filter(
        in_local_period | is_within_period(study)
    )


def _prefilter_to_period(readings: DataFrame, study: Study) -> DataFrame:
    datetime_str = col("datetime")
    in_padded_period = timestamps.is_local_date_between(
        datetime_str, study.first_date, study.last_date, margin_days=1
    )
    utc_time = timestamps.utc_time(datetime_str).alias("utc_time")
    return readings.filter(in_padded_period).select(*READING_COLUMNS, utc_time)

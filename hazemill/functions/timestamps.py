"""Parse and validate ISO 8601 sensor timestamps such as `2023-06-15T08:00:00+05:30`.

Analysis uses the local wall-clock time in the string. Only the study period filter uses the UTC
instant. Neither depends on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    substring,
    timestamp_add,
    unix_date,
    unix_seconds,
    when,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def is_valid_date(text: Column) -> Column:
    """Check whether the string is a valid date in strict `yyyy-MM-dd` format."""
    return local_date(text).isNotNull() & text.rlike(rf"\A{_DATE_PATTERN}\z")


def is_valid_timestamp(text: Column) -> Column:
    """Check for a valid date and time followed by `Z` or a UTC offset of up to 18 hours."""
    return local_date(text).isNotNull() & text.rlike(
        rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}\z"
    )


def local_date(text: Column) -> Column:
    """Extract the local date from a valid timestamp string."""
    return substring(text, 1, 10).try_cast("date")


def written_hour(text: Column) -> Column:
    """Extract the local hour from a valid timestamp string, truncating minutes."""
    return substring(text, 12, 2).try_cast("int")


def _add_to_epoch(unit: str, amount: Column) -> Column:
    return timestamp_add(unit, amount, lit("1970-01-01").cast("timestamp_ntz"))


def utc_time(text: Column) -> Column:
    """Convert a valid timestamp string to a `timestamp_ntz` in UTC."""
    return _add_to_epoch("SECOND", unix_seconds(text.try_cast("timestamp")))


def utc_epoch_hour(text: Column) -> Column:
    """Convert a valid timestamp string to a UTC epoch hour, truncating minutes."""
    return floor(unix_seconds(text.try_cast("timestamp")) / SECONDS_PER_HOUR)


def is_local_date_between(
    text: Column, first_date: date, last_date: date, margin_days: int
) -> Column:
    """Check whether the local date is in an inclusive range padded by `margin_days` at each end.

    This uses plain string comparisons, so predicate pushdown can skip Parquet row groups.
    """
    start = date_sub(lit(first_date), margin_days)
    stop = date_add(lit(last_date), margin_days + 1)
    return (text >= start.cast("string")) & (text < stop.cast("string"))


def is_utc_date_between(text: Column, first_date: date, last_date: date) -> Column:
    """Check whether the UTC date is in an inclusive range; null for an invalid timestamp.

    Offsets are less than a day, so UTC conversion is skipped for dates well inside the range.
    """
    in_inner_range = is_local_date_between(text, first_date, last_date, margin_days=-1)
    in_range = in_inner_range | utc_time(text).cast("date").between(
        first_date, last_date
    )
    return when(is_valid_timestamp(text), in_range)


def to_epoch_hour(day: Column, hour: Column) -> Column:
    """Convert a date and hour to wall-clock hours since 1970, so adjacent hours differ by one."""
    return unix_date(day) * HOURS_PER_DAY + hour


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Convert an epoch hour to a date."""
    return date_from_unix_date(floor(epoch_hour / HOURS_PER_DAY).cast("int"))


def epoch_hour_to_hour_of_day(epoch_hour: Column) -> Column:
    """Convert an epoch hour to the hour of day."""
    return pmod(epoch_hour, lit(HOURS_PER_DAY))


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Convert an epoch hour to a `timestamp_ntz`."""
    return _add_to_epoch("HOUR", epoch_hour)

"""Calendar features and labels: seasons, rush hours, weekends, and day and month names."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, greatest, lit

from hazemill.functions.numeric import element_at_index


class Season(NamedTuple):
    """A season's name in the weather feed, its chart label and its months."""

    name: str
    short_name: str
    months: tuple[int, ...]


# The region's monsoon calendar. A season's index is its code.
SEASONS = (
    Season("Northeast Monsoon", "NE Monsoon", (12, 1, 2)),
    Season("First Inter-monsoon", "Inter-monsoon 1", (3, 4)),
    Season("Southwest Monsoon", "SW Monsoon", (5, 6, 7, 8, 9)),
    Season("Second Inter-monsoon", "Inter-monsoon 2", (10, 11)),
)

# Morning and evening rush hours, and the English day and month abbreviations used in reports.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
MONTHS = range(1, 13)


def rush_hour_flag(hour: Column) -> Column:
    """Return 1 during rush hours, otherwise 0."""
    return hour.isin(*RUSH_HOURS).cast("int")


def weekend_flag(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0. Monday is day 0."""
    return (day_of_week >= DAY_NAMES.index("Sat")).cast("int")


def day_name(day_of_week: Column) -> Column:
    """Map days 0 to 6 to `Mon` through `Sun`."""
    return element_at_index(DAY_NAMES, day_of_week)


def month_name(month: Column) -> Column:
    """Map months 1 to 12 to `Jan` through `Dec`."""
    return element_at_index(MONTH_NAMES, month - 1)


def season_of_month(month: Column) -> Column:
    """Return the season code for a month."""
    codes = {
        month_num: code
        for code, season in enumerate(SEASONS)
        for month_num in season.months
    }
    return element_at_index((codes[month_num] for month_num in MONTHS), month - 1)


def season_of_name(name: Column) -> Column:
    """Return the season code for an exact name match. Unknown names and null map to 0."""
    position = array_position(lit([season.name for season in SEASONS]), name)
    return greatest(position - 1, lit(0)).cast("int")


def season_name(code: Column) -> Column:
    """Return the full name for a season code."""
    return element_at_index((season.name for season in SEASONS), code)


def season_short_name(code: Column) -> Column:
    """Return the chart label for a season code."""
    return element_at_index((season.short_name for season in SEASONS), code)

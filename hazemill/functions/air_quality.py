"""Air quality index (AQI) and health risk levels derived from PM2.5 concentrations."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, rint, when

from hazemill.functions.numeric import (
    NANOS_PER_UNIT,
    comparable,
    is_present,
    element_at_index,
    to_nanos,
)


class Band(NamedTuple):
    """A PM2.5 range in µg/m³ and the AQI range it maps to."""

    pm25_low: float
    pm25_high: float
    aqi_low: int
    aqi_high: int

    @property
    def slope(self) -> float:
        """AQI points per µg/m³."""
        return (self.aqi_high - self.aqi_low) / (self.pm25_high - self.pm25_low)


# The US EPA's 2012 breakpoints for PM2.5. A band's position is its risk level.
BANDS = (
    Band(0.0, 12.0, 0, 50),
    Band(12.1, 35.4, 51, 100),
    Band(35.5, 55.4, 101, 150),
    Band(55.5, 150.4, 151, 200),
    Band(150.5, 250.4, 201, 300),
    Band(250.5, 500.4, 301, 500),
)
RISK_LEVELS = range(len(BANDS))
SENSITIVE_LEVEL = 2
UNHEALTHY_PM25 = BANDS[SENSITIVE_LEVEL].pm25_low
MAX_AQI = 500
GUIDELINE_PM25 = 35.4

# Labels, colours and advice for risk levels 0 to 5.
RISK_LABELS = (
    "Good",
    "Moderate",
    "Unhealthy (Sensitive)",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
SENSITIVE_SHORT_LABEL = "Unhealthy(Sens)"
SENSITIVE_LONG_LABEL = "Unhealthy for Sensitive Groups"
RISK_COLORS = ("#00e400", "#ffff00", "#ff7e00", "#ff0000", "#8f3f97", "#7e0023")
RISK_TEXT_COLORS = ("#000000", "#000000", "#000000", "#ffffff", "#ffffff", "#ffffff")
RISK_ADVICE = (
    "Safe for all activities",
    "Safe for all activities",
    "Sensitive groups should limit outdoor exposure",
    "Everyone should reduce prolonged outdoor activity",
    "Stay indoors. Wear a mask if going outside.",
    "Stay indoors. Wear a mask if going outside.",
)


def _interpolate_aqi(pm25: Column) -> Column:
    """Return the unrounded AQI, or null if the concentration is outside every band."""

    def interpolate_band(band: Band) -> Column:
        in_band = pm25.between(band.pm25_low, band.pm25_high)
        return when(in_band, band.slope * (pm25 - band.pm25_low) + band.aqi_low)

    return coalesce(*map(interpolate_band, BANDS))


def aqi(pm25: Column) -> Column:
    """Return the AQI rounded half to even, or null for a missing or negative concentration.

    A concentration outside every band maps to 500, including values such as 12.05 in the narrow
    gaps between bands. Apply `cut_to_tenths` first to follow the published rule, which has no gaps.
    """
    index = coalesce(rint(_interpolate_aqi(pm25)).cast("int"), lit(MAX_AQI))
    return when(is_present(pm25) & (pm25 >= 0), index)


def cut_to_tenths(pm25: Column) -> Column:
    """Floor the concentration to one decimal place, ignoring float error: 35.4 stays 35.4."""
    return floor(to_nanos(pm25) / (NANOS_PER_UNIT / 10)) / 10


def between_bands(pm25: Column) -> Column:
    """Check whether the concentration falls in a gap between two bands."""
    in_range = pm25.between(BANDS[0].pm25_low, BANDS[-1].pm25_high)
    return in_range & _interpolate_aqi(pm25).isNull()


def risk_level(index: Column) -> Column:
    """Map an integer or fractional AQI to risk level 0 to 5 by counting band limits exceeded."""
    return sum((index > band.aqi_high).cast("int") for band in BANDS[:-1])


def risk_label(
    level: Column, sensitive_label: str = RISK_LABELS[SENSITIVE_LEVEL]
) -> Column:
    """Return the label for a risk level. The label for sensitive groups varies by report."""
    return when(level == SENSITIVE_LEVEL, sensitive_label).otherwise(
        element_at_index(RISK_LABELS, level)
    )


def risk_advice(level: Column) -> Column:
    """Return the health advice for a risk level."""
    return element_at_index(RISK_ADVICE, level)


def exceeds_guideline(mean_pm25: Column) -> Column:
    """Check whether a mean concentration exceeds the PM2.5 guideline."""
    return comparable(mean_pm25) > GUIDELINE_PM25

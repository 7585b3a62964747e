"""Schemas for the input tables and the JSON bodies of raw API responses."""

READINGS = (
    "datetime string, location_id bigint, location string, latitude double, longitude double, "
    "sensor_id bigint, pm25 double"
)

TABLES = {
    "readings_raw": f"{READINGS}, landed_at timestamp_ntz",
    "weather_raw": (
        "datetime string, date string, hour int, temperature double, humidity double, "
        "wind_speed double, month int, season string"
    ),
    "location_pages": "page_id bigint, fetched_at timestamp_ntz, status int, body string",
    "measurement_pages": (
        "page_id bigint, fetch_id bigint, sensor_id bigint, page_no int, "
        "fetched_at timestamp_ntz, status int, body string"
    ),
    "export_lines": "file_id bigint, line_no int, line string",
    "forecast_log": (
        "forecast_id bigint, model_version string, location_id bigint, date date, hour int, "
        "reg_pred double, clf_pred int, issued_at timestamp_ntz"
    ),
    "scenarios": (
        "scenario_id bigint, requested_at timestamp_ntz, note string, hour int, day_of_week int, "
        "month int, is_weekend int, is_rush_hour int, season_encoded int, temperature double, "
        "humidity double, wind_speed double, temp_humidity double, lag_pm25_1h double, "
        "lag_pm25_24h double, lag_pm25_48h double, rolling_mean_24h double, rolling_mean_7d double"
    ),
}

# These columns are optional because they can be derived or most jobs do not need them.
OPTIONAL_COLUMNS = {
    "readings_raw": ("landed_at",),
    "weather_raw": ("datetime", "date", "hour", "month", "season"),
    "scenarios": ("requested_at", "note"),
}

# Only the fields in use are declared; the parser skips all others.
LOCATION_BODY = """
    results array<struct<
        id bigint,
        name string,
        locality string,
        provider struct<name string>,
        coordinates struct<latitude double, longitude double>,
        sensors array<struct<id bigint, name string, parameter struct<name string>>>
    >>
"""

# `found` can be a number or a string such as ">1000".
MEASUREMENT_BODY = """
    meta struct<`limit` int, found string>,
    results array<struct<value double, period struct<datetimeTo struct<local string>>>>
"""

# DDL fragments shared by the tables that the jobs maintain.
HOURLY_KEY = "date date, hour int, location_id bigint, location string, latitude double, longitude double"
TOTALS = "pm25_sum double, n_readings bigint"
WEATHER_MEASURES = "temperature double, humidity double, wind_speed double"

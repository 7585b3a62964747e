"""Column name groups shared across modules."""

READING_COLUMNS = (
    "datetime",
    "location_id",
    "location",
    "latitude",
    "longitude",
    "sensor_id",
    "pm25",
)

# A station that is renamed or moved can have several hourly rows in one hour.
HOURLY_KEY = ("date", "hour", "location_id", "location", "latitude", "longitude")
STATION_HOUR_KEY = ("location_id", "date", "hour")
WEATHER_KEY = ("date", "hour")

WEATHER_MEASURES = ("temperature", "humidity", "wind_speed")
CALENDAR_FEATURES = (
    "day_of_week",
    "month",
    "is_weekend",
    "is_rush_hour",
    "season_encoded",
)

# Lag offsets, rolling window sizes and the forecast horizon.
LAGS = {"lag_pm25_1h": 1, "lag_pm25_24h": 24, "lag_pm25_48h": 48}
ROLLING_MEANS = {"rolling_mean_24h": 24, "rolling_mean_7d": 168}
FORECAST_HORIZON = 24

# Model inputs, in feature vector order.
FEATURES = (
    "hour",
    *CALENDAR_FEATURES,
    *WEATHER_MEASURES,
    "temp_humidity",
    *LAGS,
    *ROLLING_MEANS,
)
TARGETS = ("next_day_aqi", "risk_level")
KEY_AND_FEATURES = tuple(dict.fromkeys(HOURLY_KEY + FEATURES))

PROCESSED_COLUMNS = (
    *HOURLY_KEY,
    *WEATHER_MEASURES,
    *CALENDAR_FEATURES,
    *LAGS,
    *ROLLING_MEANS,
    "temp_humidity",
    "pm25",
    "aqi",
    "risk_level",
    "risk_label",
    "next_day_aqi",
)

-- Present and null values per engineered feature.
-- uses: hourly_features
SELECT feature, n_present, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM hourly_features)
UNPIVOT (n_present FOR feature IN (
    hour, day_of_week, month, is_weekend, is_rush_hour, season_encoded, lag_pm25_1h, lag_pm25_24h,
    lag_pm25_48h, rolling_mean_24h, rolling_mean_7d, temp_humidity, next_day_aqi
))

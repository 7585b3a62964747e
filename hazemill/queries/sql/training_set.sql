-- Processed rows with all features.
-- uses: preprocess_job
SELECT date, hour, location_id, location, latitude, longitude,
       day_of_week, month, is_weekend, is_rush_hour, season_encoded,
       temperature, humidity, wind_speed, temp_humidity,
       lag_pm25_1h, lag_pm25_24h, lag_pm25_48h, rolling_mean_24h, rolling_mean_7d,
       next_day_aqi, risk_level
FROM preprocess_job
WHERE lag_pm25_48h IS NOT NULL AND temperature IS NOT NULL

-- All features and targets of every hourly row.
-- uses: aqi_risk, merge_weather, calendar_features, lag_features, rolling_means
SELECT date, hour, location_id, location, latitude, longitude, temperature, humidity, wind_speed,
       day_of_week, month, is_weekend, is_rush_hour, season_encoded,
       lag_pm25_1h, lag_pm25_24h, lag_pm25_48h, rolling_mean_24h, rolling_mean_7d, temp_humidity,
       aqi_risk.pm25, aqi, risk_level, risk_label, next_day_aqi
FROM aqi_risk
JOIN merge_weather USING (date, hour, location_id, location, latitude, longitude)
JOIN calendar_features USING (date, hour, location_id, location, latitude, longitude)
JOIN lag_features USING (date, hour, location_id, location, latitude, longitude)
JOIN rolling_means USING (date, hour, location_id, location, latitude, longitude)

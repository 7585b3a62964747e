-- Hourly means with their weather, or with the medians over the rows that have some.
-- uses: hourly_mean, clean_weather
SELECT date, hour, location_id, location, latitude, longitude, pm25,
       coalesce(w.temperature, median(w.temperature) OVER ()) AS temperature,
       coalesce(w.humidity, median(w.humidity) OVER ()) AS humidity,
       coalesce(w.wind_speed, median(w.wind_speed) OVER ()) AS wind_speed,
       season, w.temperature IS NULL AS weather_missing
FROM hourly_mean LEFT JOIN clean_weather w USING (date, hour)

-- Hourly means with their weather, unfilled.
-- uses: hourly_mean, clean_weather
SELECT date, hour, location_id, location, latitude, longitude, pm25,
       temperature, humidity, wind_speed, season
FROM hourly_mean LEFT JOIN clean_weather USING (date, hour)

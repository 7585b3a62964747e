-- Calendar and weather features of every hourly row.
-- uses: merge_weather
SELECT date, hour, location_id, location, latitude, longitude,
       (isodow(date) - 1)::INTEGER AS day_of_week,
       month(date)::INTEGER AS month,
       (isodow(date) >= 6)::INTEGER AS is_weekend,
       (hour IN (7, 8, 9, 17, 18, 19))::INTEGER AS is_rush_hour,
       CASE season WHEN 'First Inter-monsoon' THEN 1 WHEN 'Southwest Monsoon' THEN 2
                   WHEN 'Second Inter-monsoon' THEN 3 ELSE 0 END AS season_encoded,
       temperature * humidity / 100 AS temp_humidity
FROM merge_weather

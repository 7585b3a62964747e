-- Hourly rows without weather, day by day.
-- uses: merge_weather
SELECT date, count(*) AS n_rows, count(*) FILTER (weather_missing) AS n_missing,
       count(DISTINCT hour) FILTER (weather_missing) AS n_hours_missing
FROM merge_weather
GROUP BY date

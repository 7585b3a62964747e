-- Means over the last 24 and 168 rows.
-- uses: hourly_mean
SELECT date, hour, location_id, location, latitude, longitude,
       avg(pm25) OVER (series ROWS 23 PRECEDING) AS rolling_mean_24h,
       avg(pm25) OVER (series ROWS 167 PRECEDING) AS rolling_mean_7d
FROM hourly_mean
WINDOW series AS (PARTITION BY location_id ORDER BY date, hour, location, latitude, longitude)

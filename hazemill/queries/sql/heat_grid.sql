-- The heat map in cells of 0.01 degrees.
-- uses: preprocess_job
SELECT floor(latitude * 100)::INTEGER AS cell_lat, floor(longitude * 100)::INTEGER AS cell_lon,
       count(*) AS n_rows, count(DISTINCT location_id) AS n_stations,
       avg(pm25) AS mean_pm25, max(pm25) AS max_pm25
FROM preprocess_job
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL

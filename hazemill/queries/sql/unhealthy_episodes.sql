-- Unbroken runs of unhealthy station hours.
-- uses: station_hours
SELECT location_id, min(clock) AS first_hour, max(clock) AS last_hour, count(*) AS n_hours,
       avg(pm25) AS mean_pm25, max(pm25) AS peak_pm25
FROM (
    SELECT *, clock - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY clock)) AS run
    FROM station_hours WHERE pm25 >= 35.5
)
GROUP BY location_id, run

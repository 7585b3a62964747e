-- The runs of UTC hours for which nothing has landed, per PM2.5 sensor of the study.
-- uses: list_sensors, geo_radius, timed_readings, timed_measurements
WITH wanted AS (
    SELECT sensor_id, location_id FROM list_sensors SEMI JOIN geo_radius USING (location_id)
    WHERE is_pm25
), landed AS (
    SELECT sensor_id, date_trunc('hour', utc_time) AS clock
    FROM (SELECT sensor_id, utc_time FROM timed_readings
          UNION SELECT sensor_id, utc_time FROM timed_measurements)
    WHERE year(utc_time) IN (2023, 2024)
    UNION
    SELECT sensor_id, unnest([TIMESTAMP '2022-12-31 23:00:00', TIMESTAMP '2025-01-01']) FROM wanted
), gaps AS (
    SELECT sensor_id, clock + INTERVAL 1 HOUR AS utc_from,
           lead(clock) OVER (PARTITION BY sensor_id ORDER BY clock) AS resumed
    FROM landed
)
SELECT sensor_id, location_id, utc_from, resumed - INTERVAL 1 SECOND AS utc_to,
       date_diff('hour', utc_from, resumed) AS n_hours, (n_hours + 999) // 1000 AS n_pages
FROM gaps JOIN wanted USING (sensor_id)
WHERE resumed > utc_from

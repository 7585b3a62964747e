-- Every hour between each station's first and last in the study period.
-- uses: station_hours
WITH measured AS (
    SELECT * FROM station_hours WHERE year(date) IN (2023, 2024)
), axis AS (
    SELECT location_id, unnest(generate_series(min(clock), max(clock), INTERVAL 1 HOUR)) AS clock
    FROM measured GROUP BY location_id
)
SELECT location_id, axis.clock::DATE AS date, hour(axis.clock)::INTEGER AS hour, pm25,
       coalesce(n_readings, 0) AS n_readings,
       date_diff('hour', max(measured.clock) OVER (PARTITION BY location_id ORDER BY axis.clock),
                 axis.clock)::INTEGER AS hours_since_reading
FROM axis LEFT JOIN measured USING (location_id, clock)

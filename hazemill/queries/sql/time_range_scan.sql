-- Archived readings whose true instant lies in the study period.
-- uses: timed_readings
SELECT datetime, location_id, location, latitude, longitude, sensor_id, pm25, utc_time
FROM timed_readings
WHERE utc_time BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59'

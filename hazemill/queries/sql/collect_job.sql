-- The PM2.5 readings of nearby stations that are not known to lie outside the study period.
-- uses: timed_measurements, list_sensors, geo_radius
SELECT page_id, position, datetime, location_id, g.name AS location, g.latitude, g.longitude,
       sensor_id, value AS pm25
FROM timed_measurements JOIN list_sensors USING (sensor_id) JOIN geo_radius g USING (location_id)
WHERE is_pm25 AND (utc_time IS NULL OR year(utc_time) IN (2023, 2024))

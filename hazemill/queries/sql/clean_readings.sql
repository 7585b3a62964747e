-- Readings with a possible value, a valid time and a known place.
-- uses: reading_fates
SELECT wall_clock::DATE AS date, hour(wall_clock)::INTEGER AS hour,
       location_id, location, latitude, longitude, sensor_id, pm25
FROM reading_fates
WHERE fate = 'clean'

-- An export reads back as the raw readings.
SELECT datetime, location_id, location, latitude, longitude, sensor_id, pm25 FROM readings_raw

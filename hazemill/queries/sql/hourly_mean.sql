-- The mean per hour, station, name and place.
-- uses: clean_readings
SELECT date, hour, location_id, location, latitude, longitude,
       round(avg(pm25), 9) AS pm25, count(*) AS n_readings
FROM clean_readings
GROUP BY ALL

-- The mean per station and hour, whatever the name or place.
-- uses: clean_readings
SELECT location_id, date, hour, date + to_hours(hour) AS clock,
       round(avg(pm25), 9) AS pm25, count(*) AS n_readings
FROM clean_readings
GROUP BY ALL

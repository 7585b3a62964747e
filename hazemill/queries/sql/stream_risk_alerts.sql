-- One alert per station and day with unhealthy hours.
-- uses: station_hours
SELECT location_id, date, min(hour) AS first_hour, count(*)::INTEGER AS n_hours,
       CASE WHEN max(pm25) < 55.5 THEN 2 WHEN max(pm25) < 150.5 THEN 3
            WHEN max(pm25) < 250.5 THEN 4 ELSE 5 END AS risk_level,
       CASE risk_level WHEN 2 THEN 'Sensitive groups should limit outdoor exposure'
                       WHEN 3 THEN 'Everyone should reduce prolonged outdoor activity'
                       ELSE 'Stay indoors. Wear a mask if going outside.' END AS advice
FROM station_hours
WHERE pm25 >= 35.5
GROUP BY location_id, date

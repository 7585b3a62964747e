-- Each station's newest hour and its last 24 clock hours.
-- uses: rated_station_hours
SELECT location_id, date, hour, pm25, aqi, risk_level,
       (count(*) OVER last_day)::INTEGER AS n_hours_24h, avg(pm25) OVER last_day AS mean_pm25_24h
FROM rated_station_hours
WINDOW last_day AS (PARTITION BY location_id ORDER BY clock RANGE INTERVAL 23 HOURS PRECEDING)
QUALIFY clock = max(clock) OVER (PARTITION BY location_id)

-- Lags, rolling means and the target by elapsed hours.
-- uses: rated_station_hours
SELECT h.location_id, h.date, h.hour, h.pm25,
       a.pm25 AS lag_pm25_1h, b.pm25 AS lag_pm25_24h, c.pm25 AS lag_pm25_48h,
       avg(h.pm25) OVER (axis RANGE INTERVAL 23 HOURS PRECEDING) AS rolling_mean_24h,
       avg(h.pm25) OVER (axis RANGE INTERVAL 167 HOURS PRECEDING) AS rolling_mean_7d,
       d.aqi AS next_day_aqi
FROM station_hours h
LEFT JOIN station_hours a ON a.location_id = h.location_id AND a.clock = h.clock - to_hours(1)
LEFT JOIN station_hours b ON b.location_id = h.location_id AND b.clock = h.clock - to_hours(24)
LEFT JOIN station_hours c ON c.location_id = h.location_id AND c.clock = h.clock - to_hours(48)
LEFT JOIN rated_station_hours d
       ON d.location_id = h.location_id AND d.clock = h.clock + to_hours(24)
WINDOW axis AS (PARTITION BY h.location_id ORDER BY h.clock)

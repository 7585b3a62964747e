-- Earlier values and the later index, counted in rows.
-- uses: aqi_risk
SELECT date, hour, location_id, location, latitude, longitude, pm25,
       lag(pm25, 1) OVER series AS lag_pm25_1h,
       lag(pm25, 24) OVER series AS lag_pm25_24h,
       lag(pm25, 48) OVER series AS lag_pm25_48h,
       lead(aqi, 24) OVER series AS next_day_aqi
FROM aqi_risk
WINDOW series AS (PARTITION BY location_id ORDER BY date, hour, location, latitude, longitude)

-- Weather rows whose three measures are possible.
SELECT * FROM weather_raw
WHERE temperature BETWEEN -10 AND 50 AND humidity BETWEEN 0 AND 100 AND wind_speed >= 0
  AND isfinite(temperature + humidity + wind_speed)

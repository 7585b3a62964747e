-- The processed table.
-- uses: hourly_features
SELECT * FROM hourly_features WHERE lag_pm25_24h IS NOT NULL AND next_day_aqi IS NOT NULL

-- Hourly means with the index of the value cut to one decimal.
-- uses: hourly_mean, risk_bands
SELECT date, hour, location_id, location, latitude, longitude, pm25, pm25_cut,
       round_even(slope * (pm25_cut - lo) + aqi_low, 0)::INTEGER AS aqi,
       level AS risk_level, pm25 > hi AS in_gap
FROM (SELECT *, floor(pm25::DECIMAL(18, 9) * 10)::DOUBLE / 10 AS pm25_cut FROM hourly_mean)
JOIN risk_bands ON pm25_cut BETWEEN lo AND hi

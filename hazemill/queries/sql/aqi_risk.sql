-- Hourly means with index and risk; a mean between two bands gets 500.
-- uses: hourly_mean, risk_bands
SELECT date, hour, location_id, location, latitude, longitude, pm25, aqi,
       level AS risk_level, label AS risk_label
FROM (
    SELECT h.*, coalesce(round_even(slope * (pm25 - lo) + aqi_low, 0), 500)::INTEGER AS aqi
    FROM hourly_mean h LEFT JOIN risk_bands ON pm25 BETWEEN lo AND hi
) JOIN risk_bands ON aqi BETWEEN aqi_low AND aqi_high

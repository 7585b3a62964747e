-- Station hours with index and risk level.
-- uses: station_hours, risk_bands
SELECT rated.*, level AS risk_level
FROM (
    SELECT h.*, coalesce(round_even(slope * (pm25 - lo) + aqi_low, 0), 500)::INTEGER AS aqi
    FROM station_hours h LEFT JOIN risk_bands ON pm25 BETWEEN lo AND hi
) rated JOIN risk_bands ON aqi BETWEEN aqi_low AND aqi_high

-- Hourly means with their count, index and risk level.
-- uses: aqi_risk
SELECT hourly_mean.*, aqi, risk_level
FROM hourly_mean JOIN aqi_risk USING (date, hour, location_id, location, latitude, longitude)

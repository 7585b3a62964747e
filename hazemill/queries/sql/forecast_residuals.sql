-- The latest usable forecasts beside their outcomes.
-- uses: preprocess_job
WITH standing AS (
    SELECT * FROM forecast_log
    WHERE isfinite(reg_pred) AND clf_pred BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY model_version, location_id, date, hour
                               ORDER BY issued_at DESC, forecast_id DESC) = 1
)
SELECT model_version, date, hour, location_id, location, latitude, longitude, season_encoded, aqi,
       next_day_aqi, risk_level, reg_pred, clf_pred,
       reg_pred - next_day_aqi AS reg_error, abs(reg_pred - next_day_aqi) AS abs_error
FROM preprocess_job JOIN standing USING (location_id, date, hour)

-- Each model's daily error and accuracy.
-- uses: forecast_residuals
SELECT model_version, date, count(*) AS n_rows, avg(abs_error) AS mae,
       max(abs_error) AS max_abs_error, avg((clf_pred = risk_level)::INTEGER) AS accuracy
FROM forecast_residuals
GROUP BY ALL

-- Each model's monthly error beside that of persistence.
-- uses: forecast_residuals
SELECT model_version, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       count(*) AS n_rows, avg(abs_error) AS mae, avg(abs(aqi - next_day_aqi)) AS persistence_mae,
       1 - mae / nullif(persistence_mae, 0) AS skill
FROM forecast_residuals
GROUP BY 1, 2, 3

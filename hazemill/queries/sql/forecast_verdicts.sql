-- Each model against the pass marks.
-- uses: regression_metrics
SELECT model_version, mae, r2, avg((clf_pred = risk_level)::INTEGER) AS accuracy,
       if(round(mae, 6) < 20, 'PASS', 'ACCEPTABLE') AS mae_verdict,
       if(round(r2, 6) > 0.5, 'PASS', 'NEEDS WORK') AS r2_verdict,
       if(round(accuracy, 6) > 0.7, 'PASS', 'NEEDS WORK') AS accuracy_verdict,
       120 - mae AS band_low, 120 + mae AS band_high,
       avg((round(abs_error, 6) <= round(mae, 6))::INTEGER) AS band_coverage
FROM forecast_residuals JOIN regression_metrics USING (model_version)
GROUP BY model_version, mae, r2

-- The headline findings.
-- uses: monthly_pattern, location_comparison
SELECT count(*) AS n_rows,
       100 * avg((risk_level = 0)::INTEGER) AS pct_good,
       100 * avg((risk_level = 1)::INTEGER) AS pct_moderate,
       100 * avg((risk_level >= 2)::INTEGER) AS pct_unhealthy,
       avg(pm25) FILTER (is_rush_hour = 1) AS rush_pm25,
       avg(pm25) FILTER (is_rush_hour = 0) AS non_rush_pm25,
       (rush_pm25 / nullif(non_rush_pm25, 0) - 1) * 100 AS rush_lift_pct,
       (SELECT month FROM monthly_pattern
        ORDER BY round(mean_pm25, 6) DESC, month LIMIT 1) AS worst_month,
       (SELECT month FROM monthly_pattern
        ORDER BY round(mean_pm25, 6), month LIMIT 1) AS best_month,
       (SELECT location FROM location_comparison
        ORDER BY round(mean_pm25, 6) DESC, location LIMIT 1) AS worst_location,
       (SELECT location FROM location_comparison WHERE rank = 1) AS best_location,
       CASE WHEN min(pm25) < max(pm25) AND min(wind_speed) < max(wind_speed)
            THEN corr(pm25, wind_speed) END AS wind_corr,
       CASE WHEN min(pm25) < max(pm25) AND min(humidity) < max(humidity)
            THEN corr(pm25, humidity) END AS humidity_corr
FROM preprocess_job

-- Every hour of the study period with the state of its weather.
-- uses: clean_weather
SELECT s.date, s.hour, s.month,
       CASE WHEN s.month IN (12, 1, 2) THEN 'Northeast Monsoon'
            WHEN s.month <= 4 THEN 'First Inter-monsoon'
            WHEN s.month <= 9 THEN 'Southwest Monsoon'
            ELSE 'Second Inter-monsoon' END AS season,
       CASE WHEN c.date IS NOT NULL THEN 'ok'
            WHEN w.date IS NOT NULL THEN 'rejected'
            ELSE 'missing' END AS weather_status
FROM (
    SELECT clock::DATE AS date, hour(clock)::INTEGER AS hour, month(clock)::INTEGER AS month
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR) AS hours(clock)
) s
LEFT JOIN clean_weather c ON c.date = s.date AND c.hour = s.hour
LEFT JOIN weather_raw w ON w.date = s.date::VARCHAR AND w.hour = s.hour

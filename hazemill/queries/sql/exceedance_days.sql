-- Days over the guideline per location and year.
-- uses: daily_trend
SELECT location, year(date)::INTEGER AS year, count(*) AS n_days,
       count(*) FILTER (round(daily_pm25, 6) > 35.4) AS n_days_over,
       100 * count(*) FILTER (round(daily_pm25, 6) > 35.4) / count(*) AS pct_over,
       first(date ORDER BY round(daily_pm25, 6) DESC, date) AS worst_date,
       first(daily_pm25 ORDER BY round(daily_pm25, 6) DESC, date) AS worst_pm25
FROM daily_trend
GROUP BY ALL

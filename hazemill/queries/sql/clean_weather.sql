-- Possible weather at a real date and hour.
-- uses: possible_weather
SELECT TRY_CAST(w.date AS DATE) AS date, hour, temperature, humidity, wind_speed, season
FROM possible_weather w
WHERE TRY_CAST(w.date AS DATE)::VARCHAR = w.date AND length(w.date) = 10 AND hour BETWEEN 0 AND 23

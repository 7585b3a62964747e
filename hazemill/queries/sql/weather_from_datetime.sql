-- Possible weather, placed in time by its timestamp alone.
-- uses: possible_weather
SELECT clock::DATE AS date, hour(clock)::INTEGER AS hour, temperature, humidity, wind_speed,
       [0, 0, 1, 1, 2, 2, 2, 2, 2, 3, 3, 0][month(clock)] AS season_encoded
FROM (
    SELECT temperature, humidity, wind_speed,
           try_strptime(substr(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') AS clock
    FROM possible_weather
    WHERE regexp_full_match(datetime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                   || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)')
)
WHERE year(clock) > 0

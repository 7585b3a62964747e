-- How many readings and hours of the study period each nearby station has.
-- uses: geo_radius, reading_fates, hour_spine
SELECT g.location_id, g.name, g.distance_km, count(r.fate) AS n_readings,
       count(*) FILTER (r.fate = 'clean') AS n_clean,
       count(DISTINCT s.date + to_hours(s.hour)) AS n_hours,
       count(DISTINCT s.date + to_hours(s.hour)) FILTER (s.weather_status = 'ok')
           AS n_hours_with_weather,
       100 * n_hours / (SELECT count(*) FROM hour_spine) AS pct_covered,
       min(s.date) AS first_date, max(s.date) AS last_date
FROM geo_radius g
LEFT JOIN (SELECT * FROM reading_fates WHERE year(utc_time) IN (2023, 2024)) r USING (location_id)
LEFT JOIN hour_spine s
    ON s.date = CASE WHEN r.fate = 'clean' THEN r.wall_clock::DATE END
   AND s.hour = hour(r.wall_clock)
GROUP BY g.location_id, g.name, g.distance_km

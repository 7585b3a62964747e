-- The processed table, marking rows that the readings landed by mid-2024 did not yet yield.
-- uses: preprocess_job, reading_fates
WITH early_hours AS (
    SELECT DISTINCT wall_clock::DATE AS date, hour(wall_clock) AS hour,
           location_id, location, latitude, longitude
    FROM reading_fates
    WHERE fate = 'clean' AND landed_at < TIMESTAMP '2024-07-01'
), early_rows AS (
    SELECT * FROM early_hours
    WINDOW series AS (PARTITION BY location_id ORDER BY date, hour, location, latitude, longitude)
    QUALIFY lag(hour, 24) OVER series IS NOT NULL AND lead(hour, 24) OVER series IS NOT NULL
)
SELECT p.*, e.location_id IS NULL AS is_new
FROM preprocess_job p
LEFT JOIN early_rows e USING (date, hour, location_id, location, latitude, longitude)

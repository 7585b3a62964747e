-- The newest value per sensor and timestamp.
-- uses: timed_measurements
SELECT sensor_id, datetime,
       first(value ORDER BY fetched_at DESC, page_id DESC, position DESC) AS value,
       first(page_id ORDER BY fetched_at DESC, page_id DESC) AS page_id,
       count(*) AS n_copies, count(DISTINCT [value]) > 1 AS is_revised
FROM timed_measurements
WHERE utc_time IS NOT NULL
GROUP BY sensor_id, datetime

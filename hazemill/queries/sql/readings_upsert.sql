-- The latest version of each archived or collected reading.
-- uses: timed_readings, collect_job
WITH versions AS (
    SELECT sensor_id, datetime, location_id, if(isnan(pm25), NULL, pm25) AS pm25,
           landed_at AS updated_at, false AS collected
    FROM timed_readings WHERE utc_time IS NOT NULL
    UNION ALL
    SELECT c.sensor_id, c.datetime, location_id, pm25, fetched_at, true
    FROM collect_job c JOIN timed_measurements USING (page_id, position) WHERE utc_time IS NOT NULL
)
SELECT sensor_id, datetime, location_id, pm25, updated_at,
       CASE WHEN bool_and(collected) OVER (PARTITION BY sensor_id, datetime) THEN 'inserted'
            WHEN collected THEN 'updated' ELSE 'kept' END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, datetime
    ORDER BY updated_at DESC, collected DESC, pm25 DESC NULLS LAST, location_id DESC
) = 1

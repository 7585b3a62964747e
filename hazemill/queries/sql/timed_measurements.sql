-- Delivered values with their UTC instant, null for an invalid timestamp.
-- uses: flatten_measurements
SELECT *,
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                          || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)')
             AND datetime NOT LIKE '0000%'
            THEN try_strptime(substr(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') END
       - to_minutes(CASE substr(datetime, 20, 1) WHEN '+' THEN 1 ELSE -1 END
           * coalesce(60 * TRY_CAST(substr(datetime, 21, 2) AS INTEGER)
                      + TRY_CAST(substr(datetime, 24, 2) AS INTEGER), 0)) AS utc_time
FROM flatten_measurements

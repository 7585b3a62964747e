-- Raw readings with the first reason for dropping them, or 'clean'.
-- uses: timed_readings
SELECT *,
       CASE WHEN pm25 IS NULL OR isnan(pm25) THEN 'missing'
            WHEN pm25 < 0 OR pm25 > 500 THEN 'out_of_range'
            WHEN wall_clock IS NULL THEN 'bad_time'
            WHEN location IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) THEN 'clean'
            ELSE 'no_place' END AS fate
FROM timed_readings

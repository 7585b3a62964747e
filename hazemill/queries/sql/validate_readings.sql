-- Each sensor's readings, counted by fate.
-- uses: reading_fates
SELECT location_id, sensor_id, count(*) AS n_rows,
       count(*) FILTER (fate = 'missing') AS n_missing,
       count(*) FILTER (fate = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (fate = 'bad_time') AS n_bad_time,
       count(*) FILTER (fate = 'no_place') AS n_no_place,
       count(*) FILTER (fate = 'clean') AS n_clean
FROM reading_fates
GROUP BY ALL

-- Rows per stage of preprocessing.
-- uses: training_set
SELECT 'readings' AS stage, count(*) AS n_rows FROM readings_raw
UNION ALL SELECT 'value_present', count(*) FROM reading_fates WHERE fate <> 'missing'
UNION ALL SELECT 'value_in_range', count(*) FROM reading_fates
          WHERE fate NOT IN ('missing', 'out_of_range')
UNION ALL SELECT 'readings_clean', count(*) FROM clean_readings
UNION ALL SELECT 'hourly', count(*) FROM hourly_mean
UNION ALL SELECT 'weather', count(*) FROM weather_raw
UNION ALL SELECT 'weather_clean', count(*) FROM clean_weather
UNION ALL SELECT 'merged', count(*) FROM merge_weather
UNION ALL SELECT 'lag_present', count(lag_pm25_24h) FROM lag_features
UNION ALL SELECT 'processed', count(*) FROM preprocess_job
UNION ALL SELECT 'trainable', count(*) FROM training_set

-- Count, mean and range of each numeric column.
-- uses: preprocess_job
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (date, location, risk_label))::DOUBLE FROM preprocess_job
    UNION ALL BY NAME SELECT NULL::DOUBLE AS hour
)
SELECT column_name, count(value) AS n_present, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name

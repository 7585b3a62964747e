-- One row per delivered value.
-- uses: usable_measurement_pages
SELECT page_id, position::INTEGER AS position, sensor_id, fetched_at,
       result ->> '$.period.datetimeTo.local' AS datetime, (result ->> 'value')::DOUBLE AS value
FROM (
    SELECT page_id, sensor_id, fetched_at, unnest(results) AS result,
           generate_subscripts(results, 1) AS position
    FROM usable_measurement_pages
)

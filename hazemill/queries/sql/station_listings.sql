-- Every listing of a station in a usable page.
SELECT fetched_at, page_id, position, (station ->> 'id')::BIGINT AS location_id,
       coalesce(station ->> 'name', 'Unknown') AS name,
       station ->> 'locality' AS locality, station ->> '$.provider.name' AS provider,
       (station ->> '$.coordinates.latitude')::DOUBLE AS latitude,
       (station ->> '$.coordinates.longitude')::DOUBLE AS longitude,
       json_extract(station, '$.sensors[*]') AS sensors
FROM (
    SELECT fetched_at, page_id, unnest(results) AS station,
           generate_subscripts(results, 1) AS position
    FROM (
        SELECT *, json_extract(if(json_valid(body), body, NULL), '$.results[*]') AS results
        FROM location_pages WHERE status = 200
    )
)
WHERE (station ->> 'id') IS NOT NULL

-- Whether all pages of each fetch have landed.
-- uses: usable_measurement_pages
WITH counted AS (
    SELECT fetch_id, sensor_id, page_no, len(results) AS n,
           coalesce(document ->> '$.meta.found', '0') AS announced,
           coalesce((document ->> '$.meta.limit')::BIGINT, 1000) AS page_limit
    FROM usable_measurement_pages
    QUALIFY row_number() OVER (PARTITION BY fetch_id, sensor_id, page_no
                               ORDER BY fetched_at DESC, page_id DESC) = 1
), last_pages AS (
    SELECT *, count(*) OVER pages AS n_pages, sum(n) OVER pages AS n_results,
           min(page_no) OVER pages AS first_page,
           TRY_CAST(regexp_extract(regexp_replace(announced, '[<>]', '', 'g'),
                                   '^ *([+-]?\d+) *$', 1) AS BIGINT) AS found
    FROM counted
    WINDOW pages AS (PARTITION BY fetch_id, sensor_id)
    QUALIFY page_no = max(page_no) OVER pages
)
SELECT fetch_id, sensor_id, coalesce(n_pages, 0) AS n_pages,
       coalesce(n_results, 0)::BIGINT AS n_results, page_no AS last_page, found,
       coalesce(first_page = 1 AND n_pages = page_no AND (n = 0 OR page_no * page_limit >= found)
                AND NOT (announced LIKE '%>%' AND n >= page_limit), false) AS is_complete
FROM (SELECT DISTINCT fetch_id, sensor_id FROM measurement_pages)
LEFT JOIN last_pages USING (fetch_id, sensor_id)

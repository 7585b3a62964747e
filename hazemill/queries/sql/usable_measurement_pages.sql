-- Each usable measurement page once, with its results.
SELECT * EXCLUDE (body), json_extract(document, '$.results[*]') AS results
FROM (
    SELECT DISTINCT *, if(json_valid(body), body, NULL) AS document
    FROM measurement_pages WHERE status = 200
)
WHERE json_type(document) = 'OBJECT'

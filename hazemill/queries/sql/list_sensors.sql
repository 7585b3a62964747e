-- Each sensor's latest listing.
-- uses: station_listings
SELECT (sensor ->> 'id')::BIGINT AS sensor_id, location_id, name AS location, locality, provider,
       latitude, longitude, sensor ->> 'name' AS sensor_name,
       sensor ->> '$.parameter.name' AS parameter,
       coalesce(parameter ILIKE '%pm25%' OR parameter ILIKE '%pm2.5%', false) AS is_pm25
FROM (
    SELECT *, unnest(sensors) AS sensor, generate_subscripts(sensors, 1) AS place
    FROM station_listings
)
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id
                           ORDER BY fetched_at DESC, page_id DESC, position DESC, place DESC) = 1

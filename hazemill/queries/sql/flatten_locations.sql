-- Each station's latest listing.
-- uses: station_listings
SELECT location_id, name, latitude, longitude,
       [(s ->> 'id')::BIGINT FOR s IN sensors IF (s ->> 'id') IS NOT NULL] AS sensor_ids
FROM station_listings
QUALIFY row_number() OVER (PARTITION BY location_id
                           ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1

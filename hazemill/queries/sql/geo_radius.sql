-- Stations within 25 km of the study centre.
-- uses: flatten_locations
SELECT location_id, name, latitude, longitude,
       2 * 6371 * asin(least(1, sqrt(abs(sin(radians(latitude - 6.9271) / 2) ** 2
           + cos(radians(6.9271)) * cos(radians(latitude))
             * sin(radians(longitude - 79.8612) / 2) ** 2)))) AS distance_km
FROM flatten_locations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND distance_km <= 25

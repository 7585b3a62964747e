-- Nearby stations without processed rows, each with the nearest mapped location.
-- uses: geo_radius, preprocess_job, location_report
SELECT g.location_id, g.name, r.location AS nearest_location, r.km AS distance_km,
       r.avg_aqi, r.risk_level,
       ['Safe for all activities',
        'Safe for all activities',
        'Sensitive groups should limit outdoor exposure',
        'Everyone should reduce prolonged outdoor activity',
        'Stay indoors. Wear a mask if going outside.',
        'Stay indoors. Wear a mask if going outside.'
       ][r.risk_level + 1] AS advice
FROM (SELECT * FROM geo_radius ANTI JOIN preprocess_job USING (location_id)) g
LEFT JOIN LATERAL (
    SELECT c.location, c.avg_aqi, c.risk_level,
           2 * 6371 * asin(least(1, sqrt(abs(sin(radians(c.latitude - g.latitude) / 2) ** 2
               + cos(radians(g.latitude)) * cos(radians(c.latitude))
                 * sin(radians(c.longitude - g.longitude) / 2) ** 2)))) AS km
    FROM location_report c
    WHERE abs(c.latitude) <= 90 AND abs(c.longitude) <= 180
    ORDER BY round(km, 6), c.location
    LIMIT 1
) r ON true

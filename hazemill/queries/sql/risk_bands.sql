-- The index bands with the wording of their risk levels.
SELECT level, lo::DOUBLE AS lo, hi::DOUBLE AS hi, aqi_low, aqi_high, label,
       (aqi_high - aqi_low) / (hi::DOUBLE - lo::DOUBLE) AS slope
FROM (VALUES
    (0, 0.0, 12.0, 0, 50, 'Good'),
    (1, 12.1, 35.4, 51, 100, 'Moderate'),
    (2, 35.5, 55.4, 101, 150, 'Unhealthy (Sensitive)'),
    (3, 55.5, 150.4, 151, 200, 'Unhealthy'),
    (4, 150.5, 250.4, 201, 300, 'Very Unhealthy'),
    (5, 250.5, 500.4, 301, 500, 'Hazardous')
) AS bands(level, lo, hi, aqi_low, aqi_high, label)

-- Zones as the transitive closure of touching markers.
-- uses: map_markers
WITH RECURSIVE unhealthy AS (
    SELECT location, risk_level, radius_m, radians(latitude) AS lat, radians(longitude) AS lon
    FROM map_markers WHERE risk_level >= 2 AND abs(latitude) <= 90 AND abs(longitude) <= 180
), touching AS (
    SELECT a.location AS here, b.location AS there
    FROM unhealthy a JOIN unhealthy b
      ON 2 * 6371000 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
             + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= a.radius_m + b.radius_m
), reachable AS (
    SELECT here, there FROM touching
    UNION
    SELECT r.here, t.there FROM reachable r JOIN touching t ON t.here = r.there
)
SELECT here AS location, min(there) AS zone, count(*) AS zone_size, max(risk_level) AS zone_risk
FROM reachable JOIN unhealthy ON unhealthy.location = there
GROUP BY here

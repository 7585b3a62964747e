-- Each sensor's hourly means against the mean of the other sensors at its station.
-- uses: clean_readings
WITH sensor_hours AS (
    SELECT location_id, sensor_id, date, hour, round(avg(pm25), 9) AS own
    FROM clean_readings
    GROUP BY ALL
), compared AS (
    SELECT *, round(avg(own) OVER (
               PARTITION BY location_id, date, hour
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ), 9) AS peer
    FROM sensor_hours
)
SELECT location_id, sensor_id, count(*) AS n_hours, count(peer) AS n_compared,
       avg(own) FILTER (peer IS NOT NULL) AS mean_pm25, avg(peer) AS peer_pm25,
       avg(abs(own - peer)) AS mean_abs_diff,
       CASE WHEN count(DISTINCT own) FILTER (peer IS NOT NULL) > 1 AND count(DISTINCT peer) > 1
            THEN corr(own, peer) END AS correlation
FROM compared
GROUP BY location_id, sensor_id

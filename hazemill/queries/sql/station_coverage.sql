-- Each station's gaps, and the targets they shift.
-- uses: hourly_mean
WITH steps AS (
    SELECT location_id, clock,
           date_diff('hour', clock, lead(clock) OVER series) AS to_next,
           date_diff('hour', clock, lead(clock, 24) OVER series) AS to_target
    FROM (SELECT location_id, date + to_hours(hour) AS clock FROM hourly_mean)
    WINDOW series AS (PARTITION BY location_id ORDER BY clock)
)
SELECT location_id, min(clock) AS first_hour, max(clock) AS last_hour,
       count(DISTINCT clock) AS n_hours,
       date_diff('hour', min(clock), max(clock)) + 1 - count(DISTINCT clock) AS n_missing,
       count(*) FILTER (to_next > 1) AS n_gaps,
       coalesce(max(to_next - 1) FILTER (to_next > 1), 0) AS longest_gap,
       count(to_target) AS n_targets,
       count(*) FILTER (to_target <> 24) AS n_targets_shifted
FROM steps
GROUP BY location_id

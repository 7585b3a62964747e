-- Each location's last complete row.
-- uses: training_set
SELECT * EXCLUDE (next_day_aqi, risk_level)
FROM training_set
QUALIFY row_number() OVER (
    PARTITION BY location
    ORDER BY location_id DESC, date DESC, hour DESC, latitude DESC, longitude DESC
) = 1

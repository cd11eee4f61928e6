WITH hourly AS (
    SELECT *, date_trunc('hour', gps_time) AS hour FROM pings
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, hour ORDER BY gps_time DESC, seq DESC) = 1
)
SELECT hour_start, vehicle_id, gps_time AS last_seen, line AS last_line
FROM (SELECT DISTINCT hour AS hour_start FROM hourly) JOIN hourly ON hour <= hour_start
QUALIFY hour = max(hour) OVER (PARTITION BY hour_start, vehicle_id) AND hour < hour_start

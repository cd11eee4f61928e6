-- Distinct vehicles per sliding six-minute window and line, unknown lines included.
SELECT time_bucket(INTERVAL 2 MINUTE, gps_time) - to_minutes(2 * step) AS window_start,
       window_start + INTERVAL 6 MINUTE AS window_end, line,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM pings, range(3) AS steps(step)
GROUP BY ALL

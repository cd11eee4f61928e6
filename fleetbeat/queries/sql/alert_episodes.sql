WITH tracked AS (
    SELECT *, CASE WHEN speed > 60 THEN '超速' WHEN speed > 0 AND speed < 20 THEN '低速' END AS state,
           60 AS max_gap
    FROM pings
)
SELECT max(seq) FILTER (starts) AS first_seq, vehicle_id, state AS alert_type,
       min(gps_time) AS started_at, max(gps_time) AS ended_at, count(*) AS alert_count,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM {{numbered_runs}} WHERE state IS NOT NULL
GROUP BY vehicle_id, run_no, state

-- The fleet's figures for each window of `windowed`.
WITH speeds AS (
    SELECT window_start, window_end, count(*) AS ping_count,
           count(DISTINCT vehicle_id) AS online_count, avg(speed) FILTER (speed > 0) AS avg_speed,
           count(*) FILTER (seq = last_seq AND speed > 0) AS moving,
           count(*) FILTER (speed > 60 OR speed > 0 AND speed < 20) AS alert_count,
           arg_max(gps_time, seq) AS latest_time
    FROM (SELECT *, max(seq) OVER (PARTITION BY window_start, vehicle_id) AS last_seq FROM windowed)
    GROUP BY ALL
)
SELECT window_start, window_end, ping_count, online_count, avg_speed, traffic_status, moving,
       online_count - moving AS parking, 90 - online_count AS offline, alert_count, latest_time
FROM {{graded_speeds}}

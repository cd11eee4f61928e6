WITH speeds AS (
    SELECT *, date_trunc('minute', ingest_time) AS window_start,
           avg(speed) FILTER (speed > 0 AND line != '未知') OVER (PARTITION BY window_start, line)
               AS avg_speed
    FROM pings
)
SELECT seq, vehicle_id AS plate, IF(speed > 60, '超速', '低速') AS alert_type, speed, line,
       window_start, avg_speed AS line_speed, traffic_status
FROM {{graded_speeds}} WHERE speed > 60 OR speed > 0 AND speed < 20

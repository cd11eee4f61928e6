WITH timed AS (
    SELECT *, date_trunc('hour', gps_time) AS hour_start,
           avg(speed) FILTER (speed > 0) OVER (PARTITION BY hour_start) AS network_speed,
           count(DISTINCT vehicle_id) OVER (PARTITION BY line, date_trunc('minute', gps_time))
               AS online
    FROM pings
), speeds AS (
    SELECT hour_start, line, count(DISTINCT vehicle_id) AS vehicle_count,
           max(online) AS peak_online,
           avg(speed) FILTER (speed > 0) AS avg_speed, max(network_speed) AS network_speed,
           count(*) FILTER (speed > 60) AS overspeed_count,
           count(*) FILTER (speed > 0 AND speed < 20) AS low_speed_count
    FROM timed WHERE line != '未知' GROUP BY ALL
)
SELECT hour_start, line, vehicle_count, peak_online, avg_speed, traffic_status,
       avg_speed / network_speed AS speed_ratio, overspeed_count, low_speed_count
FROM {{graded_speeds}}

SELECT date_trunc('minute', gps_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       vehicle_id, seq, gps_time, lat, lng, speed, line
FROM pings
QUALIFY seq = max(seq) OVER (PARTITION BY window_start, vehicle_id)

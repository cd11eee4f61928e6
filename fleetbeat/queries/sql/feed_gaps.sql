SELECT seq, gps_time, epoch(gps_time - lag(gps_time) OVER (ORDER BY gps_time, seq)) AS gap_seconds
FROM pings

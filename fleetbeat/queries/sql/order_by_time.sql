SELECT seq, vehicle_id, gps_time, row_number() OVER (ORDER BY gps_time, seq) AS replay_position
FROM pings

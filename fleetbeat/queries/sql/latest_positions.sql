WITH points AS (SELECT * FROM pings QUALIFY seq = max(seq) OVER (PARTITION BY vehicle_id))
SELECT vehicle_id, seq, gps_time, lng, lat, speed, line,
       IF(speed > 0, 'moving', 'parking') AS status
FROM {{map_points}}

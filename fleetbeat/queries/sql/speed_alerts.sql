WITH points AS (SELECT * FROM pings WHERE speed > 60 OR speed > 0 AND speed < 20)
SELECT seq, vehicle_id AS plate, speed, IF(speed > 60, '超速', '低速') AS alert_type,
       gps_time AS alert_time, lng, lat, line
FROM {{map_points}}

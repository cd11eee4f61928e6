SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY gps_time, seq) AS list_position,
       seq, gps_time AS alert_time, IF(speed > 60, '超速', '低速') AS alert_type,
       vehicle_id AS plate, speed, coalesce(line_code, '未知') AS line
FROM {{requested_frames}} WHERE endpoint = 'alerts' AND (speed > 60 OR speed > 0 AND speed < 20)
QUALIFY list_position <= 50

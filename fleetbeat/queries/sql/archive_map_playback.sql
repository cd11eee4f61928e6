WITH points AS (
    SELECT * FROM {{archive_frames}} WHERE seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY frame, vehicle_id
                               ORDER BY abs(epoch(gps_time - frame)), gps_time, seq) = 1
)
SELECT frame AS frame_time, vehicle_id AS plate, seq AS row_no, lng, lat, speed,
       coalesce(line_code, '未知') AS line, IF(speed > 0, 'green', 'red') AS color
FROM {{map_points}}

WITH points AS (
    SELECT * FROM {{requested_frames}} WHERE endpoint IN ('vehicles', 'query') AND seq IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request_id, vehicle_id
        ORDER BY abs(epoch_us(gps_time) - epoch_us(instant)), gps_time, seq) = 1
)
SELECT request_id, vehicle_id AS plate, seq, gps_time, lng, lat, speed,
       coalesce(line_code, '未知') AS line, IF(speed > 0, 'green', 'red') AS color
FROM {{map_points}}

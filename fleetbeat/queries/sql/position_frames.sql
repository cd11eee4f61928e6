WITH points AS (
    SELECT pings.*, date_trunc('minute', gps_time) + to_minutes(step) AS frame_time,
           abs(epoch(gps_time - frame_time)) AS apart
    FROM pings, range(2) AS steps(step)
    WHERE apart <= 30 AND frame_time::DATE = gps_time::DATE
    QUALIFY row_number() OVER (PARTITION BY frame_time, vehicle_id
                               ORDER BY apart, gps_time, seq) = 1
)
SELECT frame_time, vehicle_id AS plate, seq, gps_time, lng, lat, speed,
       coalesce(nullif(regexp_replace(line, '路$', ''), ''), '未知') AS line,
       IF(speed > 0, 'green', 'red') AS color
FROM {{map_points}}

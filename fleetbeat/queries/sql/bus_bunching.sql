WITH buses AS (
    SELECT *, date_trunc('minute', gps_time) AS window_start FROM {{located_pings}}
    QUALIFY row_number() OVER (PARTITION BY window_start, vehicle_id
                               ORDER BY gps_time DESC, seq DESC) = 1 AND speed > 0 AND line != '未知'
), pairs AS (
    SELECT a.*, b.vehicle_id AS nearest_vehicle, b.lng AS other_lng, b.lat AS other_lat
    FROM buses a JOIN buses b USING (window_start, line) WHERE a.vehicle_id != b.vehicle_id
)
SELECT window_start, vehicle_id, line, nearest_vehicle, distance_m
FROM {{pair_distances}} WHERE distance_m <= 200
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance_m, nearest_vehicle) = 1

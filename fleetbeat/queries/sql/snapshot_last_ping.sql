SELECT request_id, vehicle_id, seq, gps_time, lat, lng, speed, line
FROM {{requested_frames}} WHERE endpoint = 'indicators' AND seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, vehicle_id ORDER BY gps_time DESC, seq DESC) = 1

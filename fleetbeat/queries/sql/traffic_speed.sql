SELECT window_start, window_end, avg_speed, traffic_status
FROM {{fleet_indicators}} WHERE avg_speed IS NOT NULL

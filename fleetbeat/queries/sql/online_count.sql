SELECT window_start, window_end, online_count FROM {{fleet_indicators}}

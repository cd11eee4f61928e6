SELECT window_start, window_end, moving, parking, offline FROM {{fleet_indicators}}

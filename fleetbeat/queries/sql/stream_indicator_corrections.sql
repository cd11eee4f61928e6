SELECT * EXCLUDE (alert_count, latest_time) FROM {{fleet_indicators}}

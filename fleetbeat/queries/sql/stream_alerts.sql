SELECT strftime(alert_time, '%Y-%m-%d %H:%M:%S.0') AS time_text, alert_type, plate, speed, line,
       lng, lat
FROM {{speed_alerts}}

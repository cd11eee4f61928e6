SELECT * FROM alert_history UNION ALL SELECT * EXCLUDE (seq) FROM {{decode_alerts}}

SELECT *, 'history' AS origin FROM alert_history
UNION ALL
SELECT * EXCLUDE (seq), 'topic'
FROM {{decode_alerts}} ANTI JOIN alert_history USING (plate, alert_time, alert_type)
QUALIFY seq = min(seq) OVER (PARTITION BY plate, alert_time, alert_type)

WITH pings AS {{decode_pings}}
SELECT * EXCLUDE (seq) REPLACE (date_trunc('second', alert_time) AS alert_time)
FROM {{speed_alerts}}

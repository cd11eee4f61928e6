SELECT 'pings' AS topic, seq, reason FROM {{parsed_ping_messages}} WHERE reason IS NOT NULL
UNION ALL
SELECT 'alerts', seq, reason FROM {{parsed_alert_messages}} WHERE reason IS NOT NULL

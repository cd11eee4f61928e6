SELECT CASE WHEN grouping(alert_date) = 1 THEN 'all' WHEN grouping(line) = 1 THEN 'date'
            WHEN grouping(alert_type) = 1 THEN 'date_line' ELSE 'date_line_type' END AS grain,
       alert_date, line, alert_type, count(*) AS alert_count,
       count(DISTINCT plate) AS vehicle_count,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM (SELECT DISTINCT *, alert_time::DATE AS alert_date FROM alert_history)
GROUP BY ROLLUP (alert_date, line, alert_type)
HAVING count(*) > 0

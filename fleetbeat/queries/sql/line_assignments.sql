WITH tracked AS (SELECT *, line AS state, 'inf'::DOUBLE AS max_gap FROM pings WHERE line != '未知')
SELECT vehicle_id, run_no AS assignment_no, line, min(gps_time) AS valid_from,
       lead(min(gps_time)) OVER (PARTITION BY vehicle_id ORDER BY run_no) AS valid_to,
       count(*) AS ping_count
FROM {{numbered_runs}}
GROUP BY vehicle_id, run_no, line

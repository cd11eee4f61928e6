WITH tracked AS (
    SELECT *, [coalesce(line, '未知'), station] AS state, 300 AS max_gap
    FROM pings WHERE station != '未知' AND regexp_matches(station, '[^\pZ\t-\r\x{85}]')
)
SELECT max(seq) FILTER (starts) AS first_seq, vehicle_id, state[1] AS line, state[2] AS station,
       min(gps_time) AS arrived_at, max(gps_time) AS left_at,
       epoch(left_at - arrived_at) AS dwell_seconds, count(*) AS ping_count
FROM {{numbered_runs}}
GROUP BY vehicle_id, run_no, state

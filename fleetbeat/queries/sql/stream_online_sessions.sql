WITH tracked AS (
    SELECT * REPLACE (ingest_time AS gps_time), true AS state, 120 AS max_gap FROM pings
)
SELECT vehicle_id, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen,
       count(*) AS ping_count, count(*) FILTER (speed > 0) AS moving_pings
FROM {{numbered_runs}}
GROUP BY vehicle_id, run_no

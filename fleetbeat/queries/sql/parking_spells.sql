WITH tracked AS (
    SELECT *, coalesce(speed, 0) <= 0 AS state, 60 AS max_gap,
           seq IN (SELECT seq FROM {{located_pings}}) AS located
    FROM pings
)
SELECT vehicle_id, min(gps_time) AS started_at, max(gps_time) AS ended_at, count(*) AS ping_count,
       first(lng ORDER BY gps_time, seq) FILTER (located) AS lng,
       first(lat ORDER BY gps_time, seq) FILTER (located) AS lat
FROM {{numbered_runs}} WHERE state
GROUP BY vehicle_id, run_no HAVING epoch(ended_at - started_at) >= 300

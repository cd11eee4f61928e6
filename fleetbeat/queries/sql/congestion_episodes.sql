WITH congested AS (
    SELECT *, date_trunc('minute', gps_time) AS minute FROM pings WHERE speed > 0 AND line != '未知'
    QUALIFY avg(speed) OVER (PARTITION BY line, minute) < 25
)
SELECT line, min(minute) AS started_at, max(minute) + INTERVAL 1 MINUTE AS ended_at,
       count(DISTINCT minute) AS minute_count, avg(speed) AS avg_speed,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM (SELECT *, minute - to_minutes(dense_rank() OVER (PARTITION BY line ORDER BY minute))
                    AS episode
      FROM congested)
GROUP BY line, episode

WITH by_gps AS {{fleet_indicators}},
by_arrival AS (
    WITH pings AS (SELECT * REPLACE (ingest_time AS gps_time) FROM main.pings)
    SELECT * FROM {{fleet_indicators}}
), shared AS (
    SELECT window_start, count(*) AS both_online
    FROM (SELECT date_trunc('minute', gps_time) AS window_start, vehicle_id FROM pings
          INTERSECT SELECT date_trunc('minute', ingest_time), vehicle_id FROM pings)
    GROUP BY ALL
)
SELECT window_start, coalesce(a.online_count, 0) AS arrival_online,
       coalesce(g.online_count, 0) AS gps_online, coalesce(both_online, 0) AS both_online,
       a.avg_speed AS arrival_speed, g.avg_speed AS gps_speed,
       a.traffic_status != g.traffic_status AS level_differs
FROM by_arrival a FULL JOIN by_gps g USING (window_start) LEFT JOIN shared USING (window_start)

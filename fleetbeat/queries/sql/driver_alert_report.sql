SELECT *, overspeed_count / nullif(moving_pings, 0) AS overspeed_share,
       rank() OVER (PARTITION BY service_date ORDER BY overspeed_count DESC) AS driver_rank
FROM (
    SELECT gps_time::DATE AS service_date,
           IF(regexp_matches(jiashiyuan, '[^\pZ\t-\r\x{85}]'), jiashiyuan, '未知') AS driver,
           count(DISTINCT vehicle_id) AS vehicle_count, count(*) FILTER (speed > 0) AS moving_pings,
           count(*) FILTER (speed > 60) AS overspeed_count,
           count(*) FILTER (speed > 0 AND speed < 20) AS low_speed_count
    FROM {{normalize_archive}} JOIN gps_archive USING (row_no)
    GROUP BY ALL
)

SELECT vehicle_id, ingest_time::DATE AS ingest_date, count(*) AS ping_count,
       count(*) FILTER (copy_no > 1) AS resent_count,
       count(*) FILTER (gps_time < newest) AS out_of_order_count,
       count(*) FILTER (delay > 30) AS late_count, max(delay) AS max_delay_seconds,
       count(*) FILTER (NOT located) AS unlocated_count,
       count(*) FILTER (coalesce(line, '未知') = '未知') AS unknown_line_count
FROM (
    SELECT *, epoch(ingest_time - gps_time) AS delay,
           seq IN (SELECT seq FROM {{located_pings}}) AS located,
           row_number() OVER (PARTITION BY vehicle_id, gps_time ORDER BY seq) AS copy_no,
           max(gps_time) OVER (PARTITION BY vehicle_id ORDER BY seq) AS newest
    FROM pings
)
GROUP BY ALL

WITH decoded AS MATERIALIZED {{decode_pings}}, history AS MATERIALIZED {{stream_monitor}},
polls AS MATERIALIZED (
    SELECT DISTINCT time_bucket(INTERVAL 2 SECOND, ingest_time) + to_seconds(2 * step) AS as_of
    FROM decoded, range(91) AS steps(step) WHERE as_of >= ingest_time
), shown AS (
    SELECT as_of, arg_max(COLUMNS(* EXCLUDE (as_of, latest_time)), window_end)
    FROM polls JOIN history ON window_end <= as_of AND as_of < window_end + INTERVAL 120 SECOND
    GROUP BY as_of
), clocks AS (
    SELECT as_of, arg_max(gps_time, seq) AS latest_time
    FROM polls JOIN decoded ON ingest_time <= as_of AND as_of < ingest_time + INTERVAL 120 SECOND
    GROUP BY as_of
), states AS (
    SELECT DISTINCT vehicle_id, ingest_time,
           arg_max(coalesce(speed > 0, false), seq) OVER so_far AS is_green,
           max(seq) FILTER (speed > 60 OR speed > 0 AND speed < 20) OVER so_far AS alert_seq
    FROM decoded WINDOW so_far AS (PARTITION BY vehicle_id ORDER BY ingest_time)
), markers AS (
    SELECT as_of, count(*) AS marker_count, count(*) FILTER (is_green) AS green_count,
           max(alert_seq) AS newest_alert_seq
    FROM (FROM polls, (SELECT DISTINCT vehicle_id FROM decoded)) AS asked
    ASOF JOIN states ON asked.vehicle_id = states.vehicle_id AND as_of >= ingest_time
    GROUP BY as_of
)
SELECT as_of, coalesce(online_count, 0) AS online_count, coalesce(top_lines, []) AS top_lines,
       coalesce(avg_speed, 0) AS avg_speed, coalesce(traffic_status, '通畅') AS traffic_status,
       coalesce(moving, 0) AS moving, coalesce(parking, 0) AS parking,
       coalesce(offline, 90) AS offline, latest_time, marker_count, green_count, newest_alert_seq
FROM markers LEFT JOIN shown USING (as_of) LEFT JOIN clocks USING (as_of)

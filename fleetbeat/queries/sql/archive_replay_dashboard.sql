WITH pings AS (
    SELECT *, row_number() OVER (ORDER BY gps_time, row_no) AS seq FROM {{normalize_archive}}
), fleet AS {{fleet_indicators}}, traffic AS {{traffic_speed}}, lists AS {{top_line_lists}},
ages AS (SELECT to_minutes(n) AS age FROM range(20) AS minutes(n)),
shown_fleet AS (
    SELECT window_end + age AS as_of, arg_min(fleet, age) AS f FROM fleet, ages GROUP BY 1
),
shown_traffic AS (
    SELECT window_end + age AS as_of, arg_min(traffic, age) AS t FROM traffic, ages GROUP BY 1
),
shown_lists AS (
    SELECT window_end + age AS as_of, arg_min(lists, age) AS l FROM lists, ages GROUP BY 1
)
SELECT as_of, coalesce(f.online_count, 0) AS online_count, coalesce(l.top_lines, []) AS top_lines,
       coalesce(t.avg_speed, 0) AS avg_speed, coalesce(t.traffic_status, '通畅') AS traffic_status,
       coalesce(f.moving, 0) AS moving, coalesce(f.parking, 0) AS parking,
       coalesce(f.offline, 90) AS offline
FROM shown_fleet FULL JOIN shown_traffic USING (as_of) FULL JOIN shown_lists USING (as_of)

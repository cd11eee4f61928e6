-- The snapshot indicators of each frame in `framed`.
WITH speeds AS (
    SELECT frame, count(DISTINCT vehicle_id) AS online_count,
           coalesce(round_even(avg(speed) FILTER (speed > 0) * 10, 0) / 10, 0) AS avg_speed,
           count(*) FILTER (recency = 1 AND speed > 0) AS moving,
           count(*) FILTER (recency = 1 AND speed = 0) AS parking
    FROM (SELECT *, row_number() OVER (PARTITION BY frame, vehicle_id
                                       ORDER BY gps_time DESC, seq DESC) AS recency FROM framed)
    GROUP BY frame
), lists AS (
    SELECT frame,
           list({'line': line_code, 'vehicle_count': n} ORDER BY n DESC, line_code)[:5] AS top
    FROM (SELECT frame, line_code, count(DISTINCT vehicle_id) AS n
          FROM framed WHERE line_code IS NOT NULL GROUP BY ALL)
    GROUP BY frame
)
SELECT frame, online_count, coalesce(top, []) AS top_lines, avg_speed,
       IF(online_count = 0, '通畅', traffic_status) AS traffic_status,
       moving, parking, 90 - online_count AS offline
FROM {{graded_speeds}} LEFT JOIN lists USING (frame)

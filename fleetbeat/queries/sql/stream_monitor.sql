WITH pings AS {{decode_pings}},
counts AS (
    SELECT time_bucket(INTERVAL 12 SECOND, ingest_time) + to_seconds(12 * step) AS window_end, line,
           count(DISTINCT vehicle_id) AS n
    FROM pings, range(1, 4) AS steps(step) GROUP BY ALL
), lists AS (
    SELECT window_end, coalesce(list({'line': line, 'vehicle_count': n} ORDER BY n DESC, line)
                                FILTER (line != '未知'), [])[:5] AS top_lines
    FROM counts GROUP BY ALL
)
SELECT * EXCLUDE (window_start, ping_count)
FROM {{stream_arrival_windows}} FULL JOIN lists USING (window_end)

SELECT * EXCLUDE (endpoint, instant, line_code)
FROM {{requested_frames}}
WHERE endpoint IN ('vehicles', 'query', 'indicators', 'alerts') AND seq IS NOT NULL

WITH windowed AS (
    SELECT *, date_trunc('minute', gps_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end
    FROM pings
)
SELECT * FROM {{window_indicators}}

WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 SECOND, ingest_time) AS window_start,
           window_start + INTERVAL 6 SECOND AS window_end
    FROM pings
)
SELECT * FROM {{window_indicators}}

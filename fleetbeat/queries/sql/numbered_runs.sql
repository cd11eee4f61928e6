-- The pings of `tracked`, numbered by vehicle into runs of one `state` with no gap over `max_gap`.
SELECT *, sum(starts::INT) OVER (PARTITION BY vehicle_id ORDER BY gps_time, seq)::BIGINT AS run_no
FROM (
    SELECT *, lag(seq) OVER track IS NULL OR state IS DISTINCT FROM lag(state) OVER track
              OR epoch(gps_time - lag(gps_time) OVER track) > max_gap AS starts
    FROM tracked WINDOW track AS (PARTITION BY vehicle_id ORDER BY gps_time, seq)
)

WITH pairs AS (
    SELECT *, lag(seq) OVER track AS previous_seq,
           lag(lng) OVER track AS other_lng, lag(lat) OVER track AS other_lat,
           epoch(gps_time - lag(gps_time) OVER track) AS gap_seconds
    FROM {{located_pings}} WINDOW track AS (PARTITION BY vehicle_id ORDER BY gps_time, seq)
)
SELECT seq, vehicle_id, gps_time, previous_seq, distance_m, gap_seconds
FROM {{pair_distances}} WHERE distance_m > 200 AND distance_m * 3.6 > 120 * gap_seconds

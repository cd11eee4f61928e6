WITH steps AS (
    SELECT *, gps_time::DATE AS service_date, epoch(lead(gps_time) OVER day - gps_time) AS gap
    FROM pings WINDOW day AS (PARTITION BY vehicle_id, gps_time::DATE ORDER BY gps_time, seq)
), pairs AS (
    SELECT seq, lng, lat, lag(lng) OVER day AS other_lng, lag(lat) OVER day AS other_lat,
           epoch(gps_time - lag(gps_time) OVER day) AS apart
    FROM {{located_pings}}
    WINDOW day AS (PARTITION BY vehicle_id, gps_time::DATE ORDER BY gps_time, seq)
)
SELECT vehicle_id, service_date, count(*) AS ping_count,
       count(DISTINCT date_trunc('minute', gps_time)) AS online_minutes,
       sum(IF(gap <= 60 AND speed > 0, gap, 0)) AS moving_seconds,
       sum(IF(gap <= 60 AND coalesce(speed, 0) <= 0, gap, 0)) AS parking_seconds,
       sum(IF(apart > 0 AND apart <= 60 AND distance_m * 3.6 <= 120 * apart, distance_m, 0))
           AS distance_m
FROM steps LEFT JOIN {{pair_distances}} USING (seq)
GROUP BY ALL

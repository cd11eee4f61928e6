WITH speeds AS (
    SELECT date_trunc('hour', gps_time) AS hour_start,
           floor(lng * 200)::BIGINT AS cell_x, floor(lat * 200)::BIGINT AS cell_y,
           count(*) AS ping_count, count(DISTINCT vehicle_id) AS vehicle_count,
           avg(speed) AS avg_speed
    FROM {{located_pings}} WHERE speed > 0 GROUP BY ALL
), points AS (
    SELECT *, (cell_x + 0.5e0) / 200 AS lng, (cell_y + 0.5e0) / 200 AS lat FROM {{graded_speeds}}
)
SELECT * EXCLUDE (lng, lat), lng AS map_lng, lat AS map_lat FROM {{map_points}}

WITH fixes AS (
    SELECT *, floor(lng * 500) AS x, floor(lat * 500) AS y FROM {{located_pings}} WHERE line != '未知'
), used AS (
    SELECT line, x, y FROM fixes WHERE gps_time < '2022-05-08'
    GROUP BY ALL HAVING count(DISTINCT vehicle_id) >= 2
)
SELECT seq, vehicle_id, gps_time, line, lng, lat
FROM fixes f
WHERE gps_time >= '2022-05-08' AND line IN (SELECT line FROM used)
  AND NOT EXISTS (FROM used u WHERE u.line = f.line AND abs(u.x - f.x) <= 1 AND abs(u.y - f.y) <= 1)

WITH RECURSIVE alerts AS (
    SELECT DISTINCT *, floor(lng * 1000)::BIGINT AS x, floor(lat * 1000)::BIGINT AS y
    FROM alert_history WHERE abs(lat) <= 90 AND abs(lng) <= 180
), dense AS (
    SELECT alert_type, x, y FROM alerts GROUP BY ALL HAVING count(*) >= 5
), connected AS (
    SELECT alert_type, x, y, [x, y] AS origin FROM dense
    UNION
    SELECT d.alert_type, d.x, d.y, c.origin
    FROM connected c JOIN dense d
      ON d.alert_type = c.alert_type AND abs(d.x - c.x) <= 1 AND abs(d.y - c.y) <= 1
), zones AS (
    SELECT alert_type, x, y, min(origin) AS zone FROM connected GROUP BY ALL
)
SELECT alert_type, zone[1] AS cell_x, zone[2] AS cell_y, count(DISTINCT (x, y)) AS cell_count,
       count(*) AS alert_count, count(DISTINCT plate) AS vehicle_count,
       avg(lng) AS center_lng, avg(lat) AS center_lat
FROM alerts JOIN zones USING (alert_type, x, y)
GROUP BY ALL

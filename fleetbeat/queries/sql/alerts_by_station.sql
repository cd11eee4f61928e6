WITH points AS {{station_locations}},
alerts AS MATERIALIZED (SELECT *, row_number() OVER () AS alert_no FROM alert_history),
pairs AS (
    SELECT alert_no, a.lng, a.lat, station, s.lng AS other_lng, s.lat AS other_lat
    FROM alerts a, {{map_points}} s WHERE abs(a.lat) <= 90 AND abs(a.lng) <= 180
), nearest AS (
    SELECT alert_no, first(station ORDER BY distance_m, station) AS name
    FROM {{pair_distances}} WHERE distance_m <= 300 GROUP BY alert_no
)
SELECT coalesce(name, '未知') AS station, alert_type, count(*) AS alert_count,
       count(DISTINCT plate) AS vehicle_count
FROM alerts LEFT JOIN nearest USING (alert_no)
GROUP BY ALL

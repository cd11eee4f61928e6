WITH RECURSIVE links AS (
    SELECT from_station, to_station, median(seconds) AS cost FROM {{station_rides}}
    GROUP BY ALL HAVING count(*) >= 2
), paths AS (
    SELECT from_station, to_station, cost AS ride_seconds, 1::BIGINT AS link_count FROM links
    UNION ALL
    SELECT p.from_station, l.to_station, min(ride_seconds + cost), link_count + 1
    FROM paths p JOIN links l ON l.from_station = p.to_station
    WHERE ride_seconds + cost <= 900
    GROUP BY ALL
)
SELECT * FROM paths WHERE from_station != to_station
QUALIFY row_number() OVER (PARTITION BY from_station, to_station
                           ORDER BY ride_seconds, link_count) = 1

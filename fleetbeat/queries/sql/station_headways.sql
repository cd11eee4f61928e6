SELECT service_date, line, from_station, to_station, count(*) AS arrival_count,
       avg(headway) AS mean_headway, max(headway) AS max_headway,
       sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait
FROM (
    SELECT *, arrived_at::DATE AS service_date, epoch(arrived_at - lag(arrived_at) OVER (
        PARTITION BY service_date, line, from_station, to_station ORDER BY arrived_at)) AS headway
    FROM {{station_rides}}
)
GROUP BY ALL HAVING count(*) >= 2

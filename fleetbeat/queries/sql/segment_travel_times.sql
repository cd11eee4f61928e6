SELECT line, from_station, to_station, hour(departed_at)::INT AS hour_of_day,
       count(*) AS ride_count, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds,
       max(seconds) AS max_seconds
FROM {{station_rides}}
GROUP BY ALL

SELECT first_seq AS seq, vehicle_id, line, earlier.station AS from_station, station AS to_station,
       earlier.left_at AS departed_at, arrived_at, epoch(arrived_at - departed_at) AS seconds
FROM (SELECT *, lag(visit) OVER (PARTITION BY vehicle_id ORDER BY arrived_at, first_seq) AS earlier
      FROM {{station_visits}} AS visit)
WHERE line = earlier.line AND line != '未知' AND from_station != to_station
  AND seconds > 0 AND seconds <= 600

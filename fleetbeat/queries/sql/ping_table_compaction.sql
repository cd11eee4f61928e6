SELECT seq, vehicle_id, gps_time, lat, lng, speed, line, station, ingest_time,
       gps_time::DATE AS service_date
FROM pings

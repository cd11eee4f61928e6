SELECT vehicle_id, gps_time, seq, lat, lng, speed, line, station, ingest_time
FROM pings QUALIFY seq = min(seq) OVER (PARTITION BY vehicle_id, gps_time)

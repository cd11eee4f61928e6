SELECT seq, gps_time AS latest_time, strftime(gps_time, '%Y-%m-%d %H:%M:%S.0') AS stored_text
FROM pings ORDER BY seq DESC LIMIT 1

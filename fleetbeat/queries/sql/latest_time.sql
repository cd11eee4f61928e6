SELECT arg_max(gps_time, seq) AS latest_time,
       coalesce(strftime(latest_time, '%Y-%m-%d %H:%M:%S'), '') AS display_time
FROM pings

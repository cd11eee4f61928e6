SELECT * FROM pings WHERE gps_time::DATE = '2022-05-07'

SELECT * FROM pings WHERE gps_time BETWEEN '2022-05-07 07:30:00' AND '2022-05-07 23:00:00'

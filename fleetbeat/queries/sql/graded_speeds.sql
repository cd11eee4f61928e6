-- The rows of `speeds`, with the traffic level of avg_speed.
SELECT *, CASE WHEN avg_speed > 35 THEN '通畅' WHEN avg_speed >= 25 THEN '缓行'
               WHEN avg_speed < 25 THEN '拥堵' END AS traffic_status
FROM speeds

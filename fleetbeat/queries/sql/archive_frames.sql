-- Each minute of the service day beside every archive row near it, or beside nulls if none is.
SELECT frame, row_no AS seq, vehicle_id, gps_time, lng, lat, speed, line_code
FROM generate_series(TIMESTAMP '2022-05-07 05:09:00', TIMESTAMP '2022-05-07 23:00:00',
                     INTERVAL 1 MINUTE) AS frames(frame)
LEFT JOIN (SELECT * FROM {{parsed_archive}} WHERE vehicle_id IS NOT NULL)
  ON gps_time BETWEEN frame - INTERVAL 30 SECOND AND frame + INTERVAL 30 SECOND

SELECT row_no, vehicle_id, gps_time, lat, lng, speed, line, line_code, station
FROM {{parsed_archive}}
WHERE vehicle_id IS NOT NULL AND gps_time IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
  AND speed IS NOT NULL AND line_readable

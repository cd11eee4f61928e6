WITH checked AS (
    SELECT *, [numbers[i] IS NULL AND coalesce(cells[i] IS NOT NULL AND raw != 'NaN', false)
               FOR raw, i IN [chehao, weidu, jingdu, sudu]] AS junk
    FROM {{parsed_archive}}
)
SELECT row_no, vehicle_id, gps_time,
       IF(junk[2] OR junk[3], 0, lat) AS lat, IF(junk[2] OR junk[3], 0, lng) AS lng,
       IF(junk[4], 0, speed) AS speed, line, station, junk[2] OR junk[3] OR junk[4] AS repaired
FROM checked WHERE vehicle_id IS NOT NULL AND gps_time IS NOT NULL AND line_readable

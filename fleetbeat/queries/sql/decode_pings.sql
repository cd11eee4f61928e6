SELECT seq, coalesce(object ->> 'chehao', 'null') AS vehicle_id,
       coalesce(try_strptime(
           regexp_extract(object ->> 'gpsTime', '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'),
           '%Y-%m-%d %H:%M:%S'), ingest_time::TIMESTAMP) AS gps_time,
       readings[1] AS lat, readings[2] AS lng, readings[3] AS speed,
       coalesce(object ->> 'line', 'null') AS line,
       IF(json_exists(object, 'station'), coalesce(object ->> 'station', 'null'), '未知') AS station,
       ingest_time
FROM {{parsed_ping_messages}} WHERE reason IS NULL

SELECT seq, coalesce(object ->> 'plate', 'null') AS plate, readings[3] AS speed,
       coalesce(object ->> 'type', 'null') AS alert_type, alert_time,
       readings[2] AS lng, readings[1] AS lat, coalesce(object ->> 'line', 'null') AS line
FROM {{parsed_alert_messages}} WHERE reason IS NULL

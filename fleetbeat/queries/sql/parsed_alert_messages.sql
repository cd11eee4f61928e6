WITH messages AS (
    SELECT seq, payload AS text,
           ['plate', 'speed', 'type', 'time', 'lng', 'lat', 'line'] AS required
    FROM alert_messages
)
SELECT *, try_strptime(regexp_extract(split_part(object ->> 'time', '.', 1),
                                      '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?$'),
                       '%Y-%m-%d %H:%M:%S') AS alert_time,
       coalesce(fault, CASE WHEN alert_time IS NULL THEN 'bad_time' END) AS reason
FROM {{parsed_messages}}

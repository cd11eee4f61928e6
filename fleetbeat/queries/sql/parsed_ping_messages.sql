WITH messages AS (
    SELECT seq, ingest_time, decode(payload) AS text,
           ['chehao', 'gpsTime', 'lat', 'lng', 'speed', 'line'] AS required
    FROM ping_messages
)
SELECT *, fault AS reason FROM {{parsed_messages}}

-- Each valid request beside every ping near its instant, or beside nulls if none is.
WITH typed AS (
    SELECT *, IF(endpoint = 'query', regexp_extract(time_text, '^[^:]*:[^:]*'),
                 coalesce(time_text, '12:00')) AS clock
    FROM snapshot_requests
), requests AS (
    SELECT *, service_date + to_hours(split_part(clock, ':', 1)::INT)
                           + to_minutes(split_part(clock, ':', 2)::INT) AS instant
    FROM typed WHERE regexp_full_match(clock, '([01]?\d|2[0-3]):[0-5]?\d')
)
SELECT request_id, endpoint, instant, pings.*,
       nullif(regexp_replace(line, '路$', ''), '') AS line_code
FROM requests LEFT JOIN pings
  ON gps_time::DATE = service_date
 AND gps_time::TIMESTAMP BETWEEN instant - INTERVAL 30 SECOND AND instant + INTERVAL 30 SECOND

WITH minutes AS (
    SELECT DISTINCT date_trunc('day', written_at) + to_minutes(n) AS as_of
    FROM (SELECT DISTINCT date_trunc('day', written_at) AS written_at FROM indicator_writes),
         range(1440) AS offsets(n)
), visible AS (
    SELECT as_of, store_key, seq, payload
    FROM minutes LEFT JOIN indicator_writes
      ON written_at <= as_of AND written_at > as_of - INTERVAL 120 SECOND
    QUALIFY row_number() OVER (PARTITION BY as_of, store_key ORDER BY seq DESC) = 1
), payloads AS (
    SELECT as_of, max(payload) FILTER (store_key = 'bus:indicators:online_count') AS online,
           max(payload) FILTER (store_key = 'bus:indicators:top5_lines') AS top,
           max(payload) FILTER (store_key = 'bus:indicators:avg_speed') AS traffic,
           max(seq) FILTER (store_key = 'bus:indicators:status_dist') AS seq,
           max(payload) FILTER (store_key = 'bus:latest_time') AS clock,
           try_cast(split_part(traffic, '|', 1) AS DOUBLE) AS speed
    FROM visible GROUP BY as_of
)
SELECT as_of, IF(regexp_full_match(online, '\s*[+-]?\d+\s*'), online::BIGINT, 0) AS online_count,
       coalesce([{'line': entry.line, 'vehicle_count': entry.count} FOR entry IN from_json(
           CASE WHEN json_valid(top) THEN top END, '[{"line": "VARCHAR", "count": "BIGINT"}]')], [])
           AS top_lines,
       IF(isfinite(speed), speed, 0) AS avg_speed,
       IF(isfinite(speed) AND contains(traffic, '|'), traffic[strpos(traffic, '|') + 1:], '通畅')
           AS traffic_status,
       coalesce(moving, 0) AS moving, coalesce(parking, 0) AS parking,
       coalesce(offline, 90) AS offline, coalesce(split_part(clock, '.', 1), '') AS latest_time
FROM payloads LEFT JOIN {{status_shares}} USING (seq)

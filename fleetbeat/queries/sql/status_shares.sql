WITH objects AS (
    SELECT seq, written_at, CASE WHEN json_valid(payload) THEN payload END::JSON AS object
    FROM indicator_writes WHERE store_key = 'bus:indicators:status_dist'
), readable AS (
    SELECT seq, written_at,
           [coalesce(try_cast(object ->> name AS BIGINT), 0)
            FOR name IN ['moving', 'parking', 'offline']] AS counts,
           list_sum(counts)::BIGINT AS total,
           [IF(total > 0, sign(n) * ((2000 * abs(n) + total) // (2 * total)) / 10, 0)
            FOR n IN counts] AS shares
    FROM objects
    WHERE json_type(object) = 'OBJECT' AND list_bool_and(
        [coalesce(json_type(object, name), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
         FOR name IN ['moving', 'parking', 'offline']])
)
SELECT seq, written_at, counts[1] AS moving, counts[2] AS parking, counts[3] AS offline, total,
       shares[1] AS moving_pct, shares[2] AS parking_pct, shares[3] AS offline_pct
FROM readable

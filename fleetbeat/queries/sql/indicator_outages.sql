SELECT *, epoch(restored_at - expired_at) AS outage_seconds
FROM (
    SELECT store_key,
           lag(written_at) OVER (PARTITION BY store_key ORDER BY written_at) + INTERVAL 120 SECOND
               AS expired_at,
           written_at AS restored_at
    FROM indicator_writes
)
WHERE expired_at < restored_at

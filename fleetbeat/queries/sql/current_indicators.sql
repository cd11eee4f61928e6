SELECT store_key, payload, written_at AS updated_at, written_at + INTERVAL 120 SECOND AS expires_at
FROM indicator_writes
WHERE expires_at > (SELECT max(written_at) FROM indicator_writes)
QUALIFY seq = max(seq) OVER (PARTITION BY store_key)

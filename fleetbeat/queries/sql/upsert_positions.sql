SELECT store_key, seq, written_at, payload
FROM position_writes QUALIFY seq = max(seq) OVER (PARTITION BY store_key)

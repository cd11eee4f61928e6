WITH pings AS {{punctual_pings}}
SELECT * FROM {{online_count}}

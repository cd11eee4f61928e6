SELECT row_number() OVER (ORDER BY seq DESC) AS list_position, * FROM {{speed_alerts}}
QUALIFY list_position <= 50

WITH points AS (SELECT seq, lng, lat FROM pings)
SELECT seq, lng AS gcj_lng, lat AS gcj_lat FROM {{gcj02_points}}

WITH shifted AS (SELECT seq, lng, lat FROM pings)
SELECT seq, lng AS bd_lng, lat AS bd_lat FROM {{bd09_points}}

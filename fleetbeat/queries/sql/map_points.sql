-- The rows of `points`, with lng and lat taken from WGS-84 to BD-09.
WITH shifted AS {{gcj02_points}}
SELECT * FROM {{bd09_points}}

-- The rows of `shifted`, with lng and lat taken from GCJ-02 to BD-09.
SELECT * EXCLUDE (z, theta) REPLACE (z * cos(theta) + 0.0065 AS lng, z * sin(theta) + 0.006 AS lat)
FROM (
    SELECT *, sqrt(lng * lng + lat * lat) + 0.00002 * sin(lat * 3000 * pi() / 180) AS z,
           atan2(lat, lng) + 0.000003 * cos(lng * 3000 * pi() / 180) AS theta
    FROM shifted
)

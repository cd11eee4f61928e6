-- The rows of `points`, with lng and lat taken from WGS-84 to GCJ-02.
SELECT * EXCLUDE (x, y, m, h, north, east) REPLACE (
    lng + degrees(east * sqrt(m) / (6378245 * cos(radians(lat)))) AS lng,
    lat + degrees(north * m * sqrt(m) / (6378245 * (1 - 0.00669342162296594323e0))) AS lat)
FROM (
    SELECT *, lng - 105 AS x, lat - 35 AS y,
           1 - 0.00669342162296594323e0 * sin(radians(lat)) ** 2 AS m,
           20 * sin(6 * pi() * x) + 20 * sin(2 * pi() * x) AS h,
           -100 + 2 * x + 3 * y + 0.2 * y * y + 0.1 * x * y + 0.2 * sqrt(abs(x))
               + 2 / 3 * (h + 20 * sin(pi() * y) + 40 * sin(pi() * y / 3)
                            + 160 * sin(pi() * y / 12) + 320 * sin(pi() * y / 30)) AS north,
           300 + x + 2 * y + 0.1 * x * x + 0.1 * x * y + 0.1 * sqrt(abs(x))
               + 2 / 3 * (h + 20 * sin(pi() * x) + 40 * sin(pi() * x / 3)
                            + 150 * sin(pi() * x / 12) + 300 * sin(pi() * x / 30)) AS east
    FROM points
)

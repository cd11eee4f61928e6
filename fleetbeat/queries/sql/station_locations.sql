SELECT station, median(lng) AS lng, median(lat) AS lat, count(*) AS fix_count
FROM {{located_pings}} WHERE station != '未知' AND regexp_matches(station, '[^\pZ\t-\r\x{85}]')
GROUP BY station

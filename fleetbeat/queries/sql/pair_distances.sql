-- The rows of `pairs`, with the great-circle distance between their two points.
SELECT *, 2 * 6371000 * asin(sqrt(
    sin(radians(lat - other_lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(other_lat)) * sin(radians(lng - other_lng) / 2) ** 2
)) AS distance_m
FROM pairs

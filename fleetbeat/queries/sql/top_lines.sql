SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY vehicle_count DESC, line) AS line_rank,
       line, vehicle_count
FROM {{line_vehicle_counts}}
QUALIFY line_rank <= 5

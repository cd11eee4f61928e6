SELECT window_start, window_end,
       coalesce(list({'line': line, 'vehicle_count': vehicle_count}
                     ORDER BY vehicle_count DESC, line)
                FILTER (line != '未知'), [])[:5] AS top_lines
FROM {{sliding_line_counts}}
GROUP BY ALL

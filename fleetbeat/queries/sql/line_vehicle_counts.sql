SELECT * FROM {{sliding_line_counts}} WHERE line != '未知'

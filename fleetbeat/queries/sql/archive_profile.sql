SELECT count(*) AS total_rows, min(gps_time) AS first_time,
       count(*) FILTER (gps_time BETWEEN '2022-05-07 07:30:00' AND '2022-05-07 23:00:00')
           AS selected_rows,
       count(*) FILTER (gps_time IS NULL) AS untimed_rows
FROM {{parsed_archive}}

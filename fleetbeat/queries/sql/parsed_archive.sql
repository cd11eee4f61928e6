-- Every archive row with its typed values, which are null where a cell is unreadable.
WITH trimmed AS (
    SELECT *, [nullif(regexp_replace(cell, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '')
               FOR cell IN [chehao, weidu, jingdu, sudu, xianlu, gpsshijian_, zhandianmingcheng]]
              AS cells
    FROM gps_archive
), numeric AS (
    SELECT *, [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
               FOR cell IN cells] AS numbers
    FROM trimmed
)
SELECT *, try_cast(trunc(numbers[1]) AS HUGEINT)::VARCHAR AS vehicle_id,
       try_strptime(regexp_extract(cells[6], '^(\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)(\.\d+)?$', 1),
                    '%Y-%m-%d %H:%M:%S') AS gps_time,
       numbers[2] / 600000 AS lat, numbers[3] / 600000 AS lng, numbers[4] AS speed,
       coalesce(try_cast(trunc(numbers[5]) AS HUGEINT) || '路', '未知') AS line,
       coalesce(try_cast(trunc(numbers[5]) AS HUGEINT)::VARCHAR, cells[5]) AS line_code,
       CASE WHEN cells[7] IS NULL THEN '未知' ELSE zhandianmingcheng END AS station,
       numbers[5] IS NOT NULL OR coalesce(cells[5], '未知') = '未知' AS line_readable
FROM numeric

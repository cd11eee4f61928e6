WITH checked AS (
    SELECT row_no, [cell FOR cell IN [
        {'name': 'chehao', 'text': chehao, 'bad': vehicle_id IS NULL},
        {'name': 'gpsshijian_', 'text': gpsshijian_, 'bad': gps_time IS NULL},
        {'name': 'weidu', 'text': weidu, 'bad': lat IS NULL},
        {'name': 'jingdu', 'text': jingdu, 'bad': lng IS NULL},
        {'name': 'sudu', 'text': sudu, 'bad': speed IS NULL},
        {'name': 'xianlu', 'text': xianlu, 'bad': NOT line_readable}] IF cell.bad] AS faults
    FROM {{parsed_archive}}
)
SELECT row_no, [fault.name FOR fault IN faults] AS bad_columns, faults[1].text AS first_bad_value
FROM checked WHERE len(faults) > 0

WITH kept AS (
    SELECT vehicle_id, epoch_us(gps_time) AS micros, lng, lat FROM {{located_pings}}
    QUALIFY seq = max(seq) OVER (PARTITION BY vehicle_id, gps_time)
), spans AS (
    SELECT *, lead(kept) OVER (PARTITION BY vehicle_id ORDER BY micros) AS later FROM kept
), ticks AS (
    SELECT *, (micros // 10000000 + step) * 10000000 AS tick,
           (tick - micros) / (later.micros - micros) AS share
    FROM spans, range(1, 7) AS steps(step)
    WHERE later.micros - micros <= 60000000 AND tick < later.micros
), points AS (
    SELECT vehicle_id, make_timestamp(micros) AS frame_time, lng, lat, false AS interpolated
    FROM kept WHERE micros // 10000000 * 10000000 = micros
    UNION ALL
    SELECT vehicle_id, make_timestamp(tick), lng + share * (later.lng - lng),
           lat + share * (later.lat - lat), true
    FROM ticks
)
SELECT * FROM {{map_points}}

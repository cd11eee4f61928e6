WITH framed AS (
    SELECT *, request_id AS frame FROM {{requested_frames}} WHERE endpoint = 'indicators'
)
SELECT frame AS request_id, * EXCLUDE (frame) FROM {{frame_indicators}}

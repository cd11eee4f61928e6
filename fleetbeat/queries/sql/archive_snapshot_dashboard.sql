WITH framed AS {{archive_frames}}
SELECT frame AS snapshot_time, * EXCLUDE (frame) FROM {{frame_indicators}}

SELECT window_start, window_end, sensor_type, frame_count, COLUMNS('^(avg|max|min)_')::DOUBLE,
       CASE WHEN NOT in_snapshot THEN 'inserted' WHEN change_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM current_summary

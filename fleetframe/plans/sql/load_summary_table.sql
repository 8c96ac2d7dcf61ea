SELECT window_start, window_end, sensor_type, frame_count, COLUMNS('^(avg|max|min)_')::DOUBLE FROM summary_snapshot

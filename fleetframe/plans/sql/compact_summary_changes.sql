SELECT window_start, window_end, sensor_type, frame_count, COLUMNS('^(avg|max|min)_')::DOUBLE, change_id,
       count(DISTINCT change_id) OVER (PARTITION BY window_start, sensor_type) AS versions,
       (epoch_us(committed_at) - epoch_us(window_end)) / 1e6 AS settle_seconds
FROM summary_log QUALIFY row_number() OVER (PARTITION BY window_start, sensor_type ORDER BY change_id DESC) = 1

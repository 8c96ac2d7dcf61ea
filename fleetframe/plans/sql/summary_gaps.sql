SELECT sensor_type, lag(window_end) OVER (PARTITION BY sensor_type ORDER BY window_start) AS gap_start,
       window_start AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS missing_minutes
FROM current_summary QUALIFY gap_start < gap_end

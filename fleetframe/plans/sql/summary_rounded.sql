SELECT window_start, sensor_type, frame_count, round(COLUMNS('_speed_kmh$'), 2)::DOUBLE,
       round(avg_rpm)::DOUBLE AS avg_rpm, round(min_fuel_pct, 1)::DOUBLE AS min_fuel_pct
FROM summary_snapshot ORDER BY window_start DESC, sensor_type

SELECT date_trunc('hour', window_start) AS hour_start, sensor_type, count(*) AS minute_rows,
       sum(s.frame_count)::BIGINT AS frame_count,
       weighted_avg(avg_speed_kmh::DOUBLE, if(s.frame_count > 0 AND avg_speed_kmh IS NOT NULL, s.frame_count, NULL))
           AS avg_speed_kmh,
       max(max_speed_kmh)::DOUBLE AS max_speed_kmh,
       weighted_avg(avg_rpm::DOUBLE, if(s.frame_count > 0 AND avg_rpm IS NOT NULL, s.frame_count, NULL)) AS avg_rpm,
       min(min_fuel_pct)::DOUBLE AS min_fuel_pct
FROM current_summary s GROUP BY 1, 2

SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, sensor_type, count(*) AS frame_count,
       avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh, avg(rpm) AS avg_rpm,
       min(fuel_pct) AS min_fuel_pct
FROM (SELECT *, date_trunc('minute', processed_at) AS window_start FROM summarised) GROUP BY ALL

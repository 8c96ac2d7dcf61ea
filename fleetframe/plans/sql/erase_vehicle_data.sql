SELECT date_trunc('minute', processed_at) AS window_start, sensor_type,
       count(*) FILTER (NOT stays) AS erased_frames, count(*) FILTER (stays) AS frame_count,
       avg(speed_kmh) FILTER (stays) AS avg_speed_kmh, max(speed_kmh) FILTER (stays) AS max_speed_kmh,
       avg(rpm) FILTER (stays) AS avg_rpm, min(fuel_pct) FILTER (stays) AS min_fuel_pct
FROM (SELECT *, vin IS NULL OR vin IN (SELECT vin FROM vehicles) AS stays FROM summarised)
GROUP BY ALL HAVING erased_frames > 0

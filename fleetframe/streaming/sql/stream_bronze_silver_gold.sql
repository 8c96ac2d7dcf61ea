SELECT vin, date_trunc('minute', event_time) AS window_start, count(*) AS frame_count,
       avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh, avg(rpm) AS avg_rpm,
       min(fuel_pct) AS min_fuel_pct, min(battery_v) AS min_battery_v
FROM (SELECT DISTINCT ON (vin, payload) * FROM sent) GROUP BY ALL

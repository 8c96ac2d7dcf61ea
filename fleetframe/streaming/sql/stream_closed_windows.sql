WITH used AS (
    SELECT *, date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM summarised WHERE processed_at BETWEEN event_time AND event_time + INTERVAL 600 SECOND
)
SELECT window_start, window_end, sensor_type, count(*) AS frame_count, avg(speed_kmh) AS avg_speed_kmh,
       max(speed_kmh) AS max_speed_kmh, avg(rpm) AS avg_rpm, min(fuel_pct) AS min_fuel_pct
FROM used WHERE window_end + INTERVAL 600 SECOND <= (SELECT max(event_time) FROM used) GROUP BY ALL

WITH windowed AS (
    SELECT *, time_bucket(to_minutes(window_minutes), event_time, TIMESTAMP '1970-01-01') AS window_start
    FROM (SELECT *, unnest([1, 5, 60]) AS window_minutes FROM summarised)
)
SELECT window_minutes, window_start, window_start + to_minutes(window_minutes) AS window_end, sensor_type,
       count(*) AS frame_count, avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh,
       avg(rpm) AS avg_rpm, min(fuel_pct) AS min_fuel_pct
FROM windowed GROUP BY ALL

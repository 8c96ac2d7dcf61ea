WITH gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY vin ORDER BY ts_ms) AS gap
    FROM on_time_samples WHERE sensor_type = 'SPEED'
)
SELECT vin, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS samples,
       avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh
FROM (SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY vin ORDER BY ts_ms) AS trip FROM gaps)
GROUP BY vin, trip

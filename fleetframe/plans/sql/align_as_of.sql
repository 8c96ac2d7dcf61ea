WITH latest AS (
    SELECT s.ts_ms AS speed_ms, o.* FROM samples s
    JOIN samples o ON o.vin = s.vin AND o.ts_ms BETWEEN s.ts_ms - 10000 AND s.ts_ms
    WHERE s.sensor_type = 'SPEED'
    QUALIFY o.ts_ms = max(o.ts_ms) OVER (PARTITION BY s.vin, s.ts_ms, o.can_id)
)
SELECT vin, speed_ms AS ts_ms, max(COLUMNS('speed_kmh|rpm|fuel_pct|itude')),
       max(data_hex) FILTER (sensor_type = 'ACCEL') AS accel_hex,
       max(data_hex) FILTER (sensor_type = 'BATTERY') AS battery_hex, speed_ms - min(latest.ts_ms) AS oldest_age_ms
FROM latest GROUP BY vin, speed_ms

WITH firsts AS (
    SELECT * FROM on_time
    QUALIFY row_number() OVER (PARTITION BY vin, can_id, ts_ms ORDER BY processed_at, record_id) = 1
)
SELECT vin, ts_ms, max(COLUMNS('speed_kmh|rpm|fuel_pct|itude')),
       max(data_hex) FILTER (sensor_type = 'ACCEL') AS accel_hex,
       max(data_hex) FILTER (sensor_type = 'BATTERY') AS battery_hex, max(processed_at) AS completed_at
FROM firsts GROUP BY vin, ts_ms HAVING count(*) = 6

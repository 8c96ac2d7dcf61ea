WITH aligned AS (
    SELECT vin, ts_ms, max(COLUMNS('speed_kmh|rpm|fuel_pct|itude')),
           max(data_hex) FILTER (sensor_type = 'ACCEL') AS accel_hex,
           max(data_hex) FILTER (sensor_type = 'BATTERY') AS battery_hex
    FROM samples GROUP BY ALL
), loads AS (
    SELECT vin, ts_ms, min(processed_at)::DATE AS first_load, max(processed_at)::DATE AS last_load
    FROM sent GROUP BY ALL
)
SELECT * FROM aligned JOIN loads USING (vin, ts_ms)

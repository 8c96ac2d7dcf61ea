SELECT vin, ts_ms, event_time, max(COLUMNS('speed_kmh|rpm|fuel_pct|itude')),
       max(data_hex) FILTER (sensor_type = 'ACCEL') AS accel_hex,
       max(data_hex) FILTER (sensor_type = 'BATTERY') AS battery_hex, count(*)::INT AS sensors_present
FROM samples GROUP BY ALL

SELECT record_id, ts_ms, sensor_type, speed_kmh, rpm, fuel_pct, latitude, longitude
FROM readable ORDER BY ts_ms DESC, record_id DESC LIMIT 5

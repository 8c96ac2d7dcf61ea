SELECT record_id, vin, ts_ms, can_id, printf('%x', can_id) AS can_id_hex, sensor_type, data_hex,
       speed_kmh, rpm, fuel_pct, latitude, longitude, printf('%x', b[20]) AS crc_hex, processed_at
FROM readable

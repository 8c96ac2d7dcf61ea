SELECT record_id, vin, event_time, sensor_type, dlc, crc_ok, speed_kmh, rpm, fuel_pct, latitude, longitude,
       accel_x, accel_y, accel_z, battery_v, battery_soc
FROM readable

SELECT a.record_id, a.vin, a.ts_ms, a.accel_x, g.ts_ms AS fix_ms, g.latitude, g.longitude
FROM (FROM on_time WHERE accel_x <= -3) a
LEFT JOIN (FROM on_time WHERE sensor_type = 'GPS') g ON g.vin = a.vin AND g.ts_ms BETWEEN a.ts_ms - 10000 AND a.ts_ms
QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY g.ts_ms DESC, g.record_id DESC) = 1

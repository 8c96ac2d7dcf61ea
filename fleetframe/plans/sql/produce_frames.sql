WITH bodies AS (
    SELECT reading_id, vin, ts_ms, unnest(['SPEED', 'RPM', 'FUEL', 'GPS', 'ACCEL', 'BATTERY']) AS sensor_type,
           rpad(unnest([
               printf('00b008%04x', raw_speed), printf('00c008%04x', raw_rpm), printf('01a008%02x', raw_fuel),
               printf('030008%08x%08x', raw_lat, raw_lon),
               printf('040008%04x%04x%04x', raw_x & 65535, raw_y & 65535, raw_z & 65535),
               printf('050008%04x%02x', raw_volts, raw_soc)]), 22, '0') AS body
    FROM encoded_readings WHERE event_time >= TIMESTAMP '1970-01-01'
)
SELECT reading_id, vin, sensor_type,
       printf('%016x%s%02x', ts_ms, body,
              list_bit_xor([('0x' || substr(body, 2 * i + 1, 2))::INT FOR i IN range(11)])) AS payload_hex
FROM bodies WHERE body IS NOT NULL

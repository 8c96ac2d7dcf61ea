WITH pieces AS (
    SELECT *, lower(substr(hex(payload), 40 * piece + 1, 40)) AS payload_hex
    FROM (SELECT *, unnest(range(octet_length(payload) // 20))::INT AS piece FROM records)
    WHERE octet_length(payload) > 20 AND octet_length(payload) % 20 = 0
)
SELECT record_id, piece, vin, try_cast('0x' || payload_hex[1:16] AS BIGINT) AS ts_ms,
       MAP {'00b008': 'SPEED', '00c008': 'RPM', '01a008': 'FUEL',
            '030008': 'GPS', '040008': 'ACCEL', '050008': 'BATTERY'}[payload_hex[17:22]] AS sensor_type,
       payload_hex, processed_at
FROM pieces
WHERE ts_ms BETWEEN 0 AND 253402300799999 AND sensor_type IS NOT NULL
  AND list_bit_xor([('0x' || substr(payload_hex, 2 * i + 1, 2))::INT FOR i IN range(8, 20)]) = 0

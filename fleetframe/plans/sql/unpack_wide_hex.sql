WITH checked AS (
    SELECT ts_ms, if(regexp_full_match(COLUMNS('_hex$'), '[0-9a-fA-F]{16}'), COLUMNS('_hex$'), NULL) FROM wide_history
), axes AS (
    SELECT *, [((('0x' || substr(accel_hex, 4 * i + 1, 4))::INT + 32768) % 65536 - 32768) / 1000 - 8
               FOR i IN range(3)] AS accel
    FROM checked
)
SELECT ts_ms, accel[1] AS accel_x, accel[2] AS accel_y, accel[3] AS accel_z,
       ('0x' || battery_hex[1:4])::INT / 100 AS battery_v, ('0x' || battery_hex[5:6])::INT::DOUBLE AS battery_soc
FROM axes

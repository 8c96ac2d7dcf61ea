-- Subqueries that the jobs' SQL definitions share. Timestamps are UTC without a zone.
WITH records AS (
    SELECT record_id, vin, payload, make_timestamp(epoch_us(processed_at)) AS processed_at FROM can_frames
),
octets AS (
    SELECT *, [try_cast('0x' || substr(hex(payload), 2 * i + 1, 2) AS BIGINT) FOR i IN range(20)] AS b,
           try_cast('0x' || substr(hex(payload), 1, 16) AS UBIGINT) AS clock
    FROM records WHERE octet_length(payload) = 20
),
fields AS (
    SELECT * EXCLUDE (clock), least(clock, 253402300799999)::BIGINT AS ts_ms,
           (b[9] * 256 + b[10])::INT AS can_id, b[11]::INT AS dlc,
           lower(substr(hex(payload), 23, 16)) AS data_hex,
           list_bit_xor(b[9:19]) = b[20] AS crc_ok,
           b[12] * 256 + b[13] AS pair_0, b[14] * 256 + b[15] AS pair_1,
           b[16] * 256 + b[17] AS pair_2, b[18] * 256 + b[19] AS pair_3
    FROM octets WHERE clock <= 253402300799999
),
readable AS (
    SELECT *, make_timestamp(ts_ms * 1000) AS event_time,
           CASE can_id WHEN 176 THEN 'SPEED' WHEN 192 THEN 'RPM' WHEN 416 THEN 'FUEL' WHEN 768 THEN 'GPS'
                       WHEN 1024 THEN 'ACCEL' WHEN 1280 THEN 'BATTERY' ELSE 'UNKNOWN' END AS sensor_type,
           if(can_id = 176, pair_0 / 100, NULL) AS speed_kmh,
           if(can_id = 192, floor(pair_0 / 4 + 0.5), NULL) AS rpm,
           if(can_id = 416, round(b[12] * 100 / 255, 1), NULL) AS fuel_pct,
           if(can_id = 768, (pair_0 * 65536 + pair_1 - 9000000) / 100000, NULL) AS latitude,
           if(can_id = 768, (pair_2 * 65536 + pair_3 - 18000000) / 100000, NULL) AS longitude,
           if(can_id = 1024, ((pair_0 + 32768) % 65536 - 32768 - 8000) / 1000, NULL) AS accel_x,
           if(can_id = 1024, ((pair_1 + 32768) % 65536 - 32768 - 8000) / 1000, NULL) AS accel_y,
           if(can_id = 1024, ((pair_2 + 32768) % 65536 - 32768 - 8000) / 1000, NULL) AS accel_z,
           if(can_id = 1280, pair_0 / 100, NULL) AS battery_v,
           if(can_id = 1280, b[14]::DOUBLE, NULL) AS battery_soc
    FROM fields
),
summarised AS (SELECT * FROM readable WHERE sensor_type IN ('SPEED', 'RPM', 'FUEL')),
intact AS (SELECT * FROM readable WHERE dlc = 8 AND crc_ok),
valid AS (SELECT * FROM intact WHERE sensor_type <> 'UNKNOWN'),
rejected AS (
    SELECT *, if(payload IS NULL, 'null_payload', 'length') AS reason
    FROM records WHERE octet_length(payload) IS DISTINCT FROM 20
    UNION ALL
    SELECT record_id, vin, payload, processed_at, 'ts_range' FROM octets WHERE clock > 253402300799999
    UNION ALL
    SELECT record_id, vin, payload, processed_at,
           CASE WHEN dlc <> 8 THEN 'dlc' WHEN NOT crc_ok THEN 'checksum' ELSE 'unknown_id' END
    FROM readable WHERE dlc <> 8 OR NOT crc_ok OR sensor_type = 'UNKNOWN'
),
sent AS (SELECT * FROM valid WHERE vin IS NOT NULL),
samples AS (
    SELECT * FROM sent QUALIFY row_number() OVER (PARTITION BY vin, can_id, ts_ms ORDER BY record_id DESC) = 1
),
on_time AS (SELECT * FROM sent WHERE processed_at BETWEEN event_time AND event_time + INTERVAL 600 SECOND),
on_time_samples AS (
    SELECT * FROM on_time QUALIFY row_number() OVER (PARTITION BY vin, can_id, ts_ms ORDER BY record_id DESC) = 1
),
fixes AS (SELECT * FROM samples WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
logged AS (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM sensor_readings),
readings AS (
    SELECT reading_id, vin, event_time, epoch_us(event_time) AS ts_us,
           if(isfinite(COLUMNS(* EXCLUDE (reading_id, vin, event_time))),
              COLUMNS(* EXCLUDE (reading_id, vin, event_time)), NULL)
    FROM logged QUALIFY row_number() OVER (PARTITION BY vin, event_time ORDER BY reading_id DESC) = 1
),
scaled_readings AS (
    SELECT *, trunc(speed_kmh * 100) AS s, trunc(rpm * 4) AS r, trunc(fuel_pct * 2.55::DOUBLE) AS f,
           trunc((latitude + 90) * 100000) AS la, trunc((longitude + 180) * 100000) AS lo,
           trunc((accel_x + 8) * 1000) AS x, trunc((accel_y + 8) * 1000) AS y, trunc((accel_z + 8) * 1000) AS z,
           trunc(battery_v * 100) AS v, trunc(battery_soc) AS c
    FROM logged
),
encoded_readings AS (
    SELECT *, epoch_us(event_time) // 1000 AS ts_ms,
           try_cast(s AS USMALLINT)::BIGINT AS raw_speed, try_cast(r AS USMALLINT)::BIGINT AS raw_rpm,
           try_cast(f AS UTINYINT)::BIGINT AS raw_fuel,
           try_cast(la AS UINTEGER)::BIGINT AS raw_lat, try_cast(lo AS UINTEGER)::BIGINT AS raw_lon,
           try_cast(x AS SMALLINT)::BIGINT AS raw_x, try_cast(y AS SMALLINT)::BIGINT AS raw_y,
           try_cast(z AS SMALLINT)::BIGINT AS raw_z,
           try_cast(v AS USMALLINT)::BIGINT AS raw_volts, try_cast(c AS UTINYINT)::BIGINT AS raw_soc
    FROM scaled_readings
),
tanks AS (SELECT * FROM vehicles WHERE isfinite(tank_litres) AND tank_litres > 0),
wide AS (
    SELECT make_timestamp(epoch_us(event_time)) AS event_time,
           if(isfinite(COLUMNS('speed_kmh|rpm|fuel_pct|itude')), COLUMNS('speed_kmh|rpm|fuel_pct|itude'), NULL)
    FROM wide_history
),
summary_snapshot AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start,
                      make_timestamp(epoch_us(window_end)) AS window_end)
    FROM summary_extract
),
summary_log AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start,
                      make_timestamp(epoch_us(window_end)) AS window_end)
    FROM summary_changes
),
current_summary AS (
    SELECT *, bool_or(change_id IS NULL) OVER (PARTITION BY window_start, sensor_type) AS in_snapshot
    FROM (FROM summary_snapshot UNION ALL BY NAME FROM summary_log)
    QUALIFY row_number() OVER (PARTITION BY window_start, sensor_type ORDER BY change_id DESC NULLS LAST) = 1
)

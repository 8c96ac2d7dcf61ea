WITH parsed AS (
    SELECT ts_ms, sensor_type, data_hex,
           try_cast(regexp_extract(COLUMNS(* EXCLUDE (ts_ms, sensor_type, data_hex)),
                                   '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM frame_extract WHERE ts_ms BETWEEN 0 AND 253402300799999
), typed AS (
    SELECT ts_ms, sensor_type, data_hex,
           if(isfinite(COLUMNS(* EXCLUDE (ts_ms, sensor_type, data_hex))),
              COLUMNS(* EXCLUDE (ts_ms, sensor_type, data_hex)), NULL)
    FROM parsed
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_type ORDER BY ts_ms, data_hex NULLS FIRST,
        speed_kmh NULLS FIRST, rpm NULLS FIRST, fuel_pct NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS rn
    FROM typed WHERE sensor_type IN ('SPEED', 'RPM', 'FUEL', 'GPS', 'ACCEL', 'BATTERY')
), paired AS (
    SELECT rn, map_from_entries(list((sensor_type, numbered))) AS s FROM numbered GROUP BY rn HAVING count(*) = 6
)
SELECT rn, s['SPEED'].ts_ms AS ts_ms, make_timestamp(s['SPEED'].ts_ms * 1000) AS event_time,
       s['SPEED'].speed_kmh AS speed_kmh, s['RPM'].rpm AS rpm, s['FUEL'].fuel_pct AS fuel_pct,
       s['GPS'].latitude AS latitude, s['GPS'].longitude AS longitude,
       s['ACCEL'].data_hex AS accel_hex, s['BATTERY'].data_hex AS battery_hex
FROM paired

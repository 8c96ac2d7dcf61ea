WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY can_id ORDER BY ts_ms, data_hex) AS rn
    FROM readable WHERE sensor_type <> 'UNKNOWN'
)
SELECT rn, max(ts_ms) FILTER (sensor_type = 'SPEED') AS ts_ms,
       max(event_time) FILTER (sensor_type = 'SPEED') AS event_time, max(COLUMNS('speed_kmh|rpm|fuel_pct|itude')),
       max(data_hex) FILTER (sensor_type = 'ACCEL') AS accel_hex,
       max(data_hex) FILTER (sensor_type = 'BATTERY') AS battery_hex
FROM numbered GROUP BY rn HAVING count(*) = 6

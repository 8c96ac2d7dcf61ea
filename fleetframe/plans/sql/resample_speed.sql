WITH speeds AS (
    SELECT vin, ts_ms, speed_kmh, lead(ts_ms) OVER w AS next_ms, lead(speed_kmh) OVER w AS next_kmh
    FROM samples WHERE sensor_type = 'SPEED' WINDOW w AS (PARTITION BY vin ORDER BY ts_ms)
), grid AS (
    SELECT *, unnest(range(ts_ms // 1000 * 1000 + 1000, next_ms, 1000)) AS grid_ms
    FROM speeds WHERE next_ms - ts_ms <= 30000
)
SELECT vin, ts_ms AS grid_ms, speed_kmh, false AS interpolated FROM speeds WHERE ts_ms % 1000 = 0
UNION ALL
SELECT vin, grid_ms, speed_kmh + (next_kmh - speed_kmh) * (grid_ms - ts_ms) / (next_ms - ts_ms), true FROM grid

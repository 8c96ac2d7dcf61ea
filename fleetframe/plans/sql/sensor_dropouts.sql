WITH gaps AS (
    SELECT vin, sensor_type, lag(ts_ms) OVER (PARTITION BY vin, can_id ORDER BY ts_ms) AS gap_start_ms,
           ts_ms AS gap_end_ms
    FROM samples
)
SELECT g.*, count(*) AS missed
FROM gaps g JOIN samples w ON w.vin = g.vin AND w.sensor_type = if(g.sensor_type = 'SPEED', 'RPM', 'SPEED')
                          AND w.ts_ms > gap_start_ms AND w.ts_ms < gap_end_ms
GROUP BY ALL HAVING count(*) >= 3

WITH RECURSIVE gauge AS (
    SELECT vin, ts_ms, fuel_pct, row_number() OVER w AS step,
           (ts_ms - lag(ts_ms) OVER w <= 300000 AND abs(b[12] - lag(b[12]) OVER w) < 26) IS NOT TRUE AS restarted
    FROM samples WHERE sensor_type = 'FUEL' WINDOW w AS (PARTITION BY vin ORDER BY ts_ms)
), filtered AS (
    SELECT *, fuel_pct AS smoothed_pct FROM gauge WHERE restarted
    UNION ALL
    SELECT g.*, 0.9 * f.smoothed_pct + 0.1 * g.fuel_pct
    FROM filtered f JOIN gauge g ON g.vin = f.vin AND g.step = f.step + 1 AND NOT g.restarted
)
SELECT * EXCLUDE (step) FROM filtered

WITH gauge AS (
    SELECT vin, ts_ms, lag(ts_ms) OVER w AS previous_ms, lag(fuel_pct) OVER w AS before_pct, fuel_pct AS after_pct,
           b[12] - lag(b[12]) OVER w AS rise, lead(b[12]) OVER w - lag(b[12]) OVER w AS lasting_rise
    FROM samples WHERE sensor_type = 'FUEL' WINDOW w AS (PARTITION BY vin ORDER BY ts_ms)
)
SELECT vin, ts_ms, previous_ms, before_pct, after_pct, rise / 255 * tank_litres AS litres
FROM gauge LEFT JOIN tanks USING (vin) WHERE rise >= 26 AND lasting_rise >= 26

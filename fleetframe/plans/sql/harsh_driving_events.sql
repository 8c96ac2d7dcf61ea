WITH kinds AS (
    SELECT vin, ts_ms, unnest(['brake', 'accelerate', 'corner']) AS kind,
           unnest([-accel_x, accel_x, abs(accel_y)]) AS strength
    FROM samples WHERE sensor_type = 'ACCEL'
), marked AS (
    SELECT *, (lag(strength) OVER w >= 3 AND ts_ms - lag(ts_ms) OVER w <= 30000) IS NOT TRUE AS starts
    FROM kinds WINDOW w AS (PARTITION BY vin, kind ORDER BY ts_ms) QUALIFY strength >= 3
)
SELECT vin, kind, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS samples, max(strength) AS peak
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY vin, kind ORDER BY ts_ms) AS run FROM marked)
GROUP BY vin, kind, run

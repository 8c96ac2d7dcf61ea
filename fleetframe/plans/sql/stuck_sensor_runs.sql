WITH marked AS (
    SELECT *, (x = lag(x) OVER w AND ts_ms - lag(ts_ms) OVER w <= 300000) IS NOT TRUE AS starts
    FROM (SELECT vin, sensor_type, ts_ms, coalesce(speed_kmh, rpm) AS x FROM samples) WHERE x IS NOT NULL
    WINDOW w AS (PARTITION BY vin, sensor_type ORDER BY ts_ms)
)
SELECT vin, sensor_type, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS samples, x AS stuck_value
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY vin, sensor_type ORDER BY ts_ms) AS run FROM marked)
GROUP BY vin, sensor_type, run, x HAVING count(*) >= 8 AND x <> 0

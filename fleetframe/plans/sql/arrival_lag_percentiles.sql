WITH lags AS (
    SELECT DISTINCT record_id, processed_at::DATE AS arrival_date, sensor_type,
           epoch_ms(date_trunc('millisecond', processed_at)) - ts_ms AS lag_ms
    FROM valid
)
SELECT arrival_date, sensor_type, count(*) AS frame_count, count(*) FILTER (lag_ms < 0) AS ahead,
       count(*) FILTER (lag_ms BETWEEN 0 AND 1000) AS within_second,
       list(lag_ms ORDER BY lag_ms)[(50 * count(*) + 99) // 100] AS p50_ms,
       list(lag_ms ORDER BY lag_ms)[(95 * count(*) + 99) // 100] AS p95_ms,
       list(lag_ms ORDER BY lag_ms)[(99 * count(*) + 99) // 100] AS p99_ms
FROM lags GROUP BY ALL

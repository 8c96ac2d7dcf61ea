WITH by_arrival AS (
    SELECT date_trunc('minute', processed_at) AS window_start, sensor_type, count(*) AS frames,
           count(*) FILTER (date_trunc('minute', processed_at) = date_trunc('minute', event_time)) AS shared,
           avg(coalesce(speed_kmh, rpm, fuel_pct)) AS arrival_mean
    FROM summarised GROUP BY ALL
), by_event AS (
    SELECT date_trunc('minute', event_time) AS window_start, sensor_type, count(*) AS frames,
           avg(coalesce(speed_kmh, rpm, fuel_pct)) AS event_mean
    FROM summarised GROUP BY ALL
)
SELECT window_start, sensor_type, coalesce(a.frames, 0) AS arrival_count, coalesce(e.frames, 0) AS event_count,
       coalesce(shared, 0) AS both_count, arrival_mean, event_mean
FROM by_arrival a FULL JOIN by_event e USING (window_start, sensor_type)

WITH judged AS (
    SELECT *, event_time > processed_at AS is_ahead, event_time < processed_at - INTERVAL 30 DAY AS is_behind FROM sent
)
SELECT vin, count(*) AS frame_count, count(*) FILTER (is_ahead) AS ahead, count(*) FILTER (is_behind) AS behind,
       max(epoch_us(event_time) - epoch_us(processed_at)) FILTER (is_ahead) / 1e6 AS max_ahead_seconds,
       max(processed_at) FILTER (is_ahead OR is_behind) AS last_wrong_at, max(processed_at) AS last_seen
FROM judged GROUP BY vin HAVING bool_or(is_ahead OR is_behind)

WITH per_minute AS (
    SELECT date_trunc('minute', processed_at) AS minute_start, count(*) AS records,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM records GROUP BY ALL
)
SELECT *, (sum(records) OVER w)::BIGINT AS total_records, sum(payload_bytes) OVER w / 1048576 AS total_mb,
       sum(records) OVER w / (epoch(minute_start) + 60 - epoch(min(minute_start) OVER w)) AS avg_records_per_sec
FROM per_minute WINDOW w AS (ORDER BY minute_start)

WITH lateness AS (
    SELECT max(ts_ms) OVER (ORDER BY processed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - ts_ms AS late_ms
    FROM (SELECT DISTINCT * FROM valid WHERE event_time <= processed_at)
), counted AS (
    SELECT delay_seconds, (SELECT count(*) FROM lateness) AS frame_count,
           (SELECT count(*) FROM lateness WHERE late_ms > 1000 * delay_seconds) AS late_frames
    FROM unnest([1, 30, 60, 600, 3600, 86400]) AS delays (delay_seconds)
)
SELECT *, 100 * late_frames / nullif(frame_count, 0) AS late_pct FROM counted

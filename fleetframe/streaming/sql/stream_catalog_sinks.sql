SELECT 'can_frames_decoded' AS table_name, processed_at::DATE AS arrival_date, sensor_type, count(*) AS row_count,
       count(DISTINCT record_id) AS distinct_keys, count(*) AS frames, max(processed_at) AS last_arrival
FROM readable GROUP BY ALL
UNION ALL
SELECT 'vehicle_summary_1min', minute::DATE, sensor_type, count(DISTINCT minute), count(DISTINCT minute), count(*),
       max(minute)
FROM (SELECT *, date_trunc('minute', processed_at) AS minute FROM summarised) GROUP BY ALL

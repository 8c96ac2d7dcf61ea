SELECT event_time::DATE AS event_date, sensor_type, count(*) AS row_count,
       count(DISTINCT record_id) AS distinct_records, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM readable GROUP BY ALL

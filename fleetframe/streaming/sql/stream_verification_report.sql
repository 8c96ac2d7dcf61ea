SELECT (SELECT count(*) FROM readable) AS decoded_rows,
       count(DISTINCT (date_trunc('minute', processed_at), sensor_type)) AS summary_rows,
       count(*) AS eligible_frames, count(*) AS summarised_frames,
       (SELECT max(ts_ms) FROM readable) AS latest_ts_ms,
       date_trunc('minute', max(processed_at)) AS latest_window_start
FROM summarised

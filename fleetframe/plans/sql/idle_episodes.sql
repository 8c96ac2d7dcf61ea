WITH marked AS (
    SELECT *, (lag(speed_kmh = 0 AND rpm > 0) OVER w AND ts_us - lag(ts_us) OVER w <= 300000000) IS NOT TRUE AS starts
    FROM readings WHERE speed_kmh IS NOT NULL AND rpm IS NOT NULL
    WINDOW w AS (PARTITION BY vin ORDER BY ts_us) QUALIFY speed_kmh = 0 AND rpm > 0
)
SELECT vin, min(event_time) AS start_time, max(event_time) AS end_time, (max(ts_us) - min(ts_us)) / 1e6 AS idle_seconds,
       count(*) AS readings, avg(rpm) AS avg_rpm
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY vin ORDER BY ts_us) AS run FROM marked)
GROUP BY vin, run HAVING idle_seconds >= 60

SELECT vin, ts_ms, rpm, avg(rpm) OVER w AS baseline_mean, stddev_samp(rpm) OVER w AS baseline_stddev
FROM on_time_samples WHERE sensor_type = 'RPM'
WINDOW w AS (PARTITION BY vin ORDER BY ts_ms ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND abs(rpm - baseline_mean) > greatest(500, 4 * baseline_stddev)

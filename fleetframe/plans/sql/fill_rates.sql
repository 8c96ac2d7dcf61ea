WITH counts AS (
    SELECT count(DISTINCT (vin, ts_ms)) AS total_records, min(event_time) AS first_event, max(event_time) AS last_event,
           count(speed_kmh) AS speed, count(rpm) AS rpm, count(fuel_pct) AS fuel, count(latitude) AS gps
    FROM samples
)
SELECT total_records, first_event, last_event,
       round((epoch_ms(last_event) // 1000 - epoch_ms(first_event) // 1000) / 6) / 10 AS duration_min,
       round(1000 * COLUMNS('^(speed|rpm|fuel|gps)$') / nullif(total_records, 0)) / 10 AS '\1_fill_pct'
FROM counts

WITH published AS (
    SELECT * FROM encoded_readings WHERE event_time >= TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY vin, ts_ms ORDER BY reading_id DESC) = 1
)
SELECT event_time::DATE AS event_date, count(*) AS wide_rows, count(DISTINCT vin) AS vehicles,
       avg(raw_speed / 100) AS avg_speed_kmh, avg(floor(raw_rpm / 4 + 0.5)) AS avg_rpm,
       avg(round(raw_fuel * 100 / 255, 1)) AS avg_fuel_pct
FROM published WHERE COLUMNS('^raw_') IS NOT NULL GROUP BY ALL

WITH steps AS (
    SELECT *, (ts_us - lag(ts_us) OVER w) / 1e6 AS step_seconds, fuel_pct - lag(fuel_pct) OVER w AS rise
    FROM readings JOIN tanks USING (vin) WHERE speed_kmh BETWEEN 0 AND 180 AND fuel_pct BETWEEN 0 AND 100
    WINDOW w AS (PARTITION BY vin ORDER BY ts_us)
)
SELECT model_name, floor(speed_kmh)::INT // 30 * 30 AS speed_band, count(*) AS step_count,
       sum(speed_kmh * step_seconds / 3600) AS distance_km, sum(-rise / 100 * tank_litres) AS litres,
       100 * litres / nullif(distance_km, 0) AS litres_per_100km
FROM steps WHERE step_seconds <= 30 AND rise <= 5 GROUP BY 1, 2

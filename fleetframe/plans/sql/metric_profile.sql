WITH metrics (metric, places) AS (VALUES ('Speed (km/h)', 2), ('RPM', 0), ('Fuel (%)', 1)),
measured AS (
    SELECT unnest(['Speed (km/h)', 'RPM', 'Fuel (%)']) AS metric, unnest([speed_kmh, rpm, fuel_pct]) AS x FROM wide
)
SELECT metric, count(x) AS samples, round(min(x), places) AS min_val, round(avg(x), places) AS avg_val,
       round(max(x), places) AS max_val, round(stddev_samp(x), places) AS stddev_val
FROM metrics LEFT JOIN measured USING (metric) GROUP BY metric, places

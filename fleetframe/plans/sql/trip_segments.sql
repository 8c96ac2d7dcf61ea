WITH gaps AS (SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY vin ORDER BY ts_us) AS gap FROM readings),
numbered AS (
    SELECT *, (1 + count(*) FILTER (gap > 300000000) OVER (PARTITION BY vin ORDER BY ts_us))::INT AS trip_no FROM gaps
), hops AS (
    SELECT vin, ts_us, (ts_us - lag(ts_us) OVER w) / 3.6e9 AS hop_hours,
           2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lag(latitude) OVER w) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
                 * sin(radians(longitude - lag(longitude) OVER w) / 2) ** 2))) AS km
    FROM numbered WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW w AS (PARTITION BY vin, trip_no ORDER BY ts_us)
)
SELECT vin, trip_no, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings,
       coalesce(sum(km) FILTER (km / hop_hours <= 300), 0) AS distance_km,
       avg(speed_kmh) FILTER (speed_kmh BETWEEN 0 AND 180) AS avg_speed_kmh,
       max(speed_kmh) FILTER (speed_kmh BETWEEN 0 AND 180) AS max_speed_kmh
FROM numbered LEFT JOIN hops USING (vin, ts_us) GROUP BY ALL

WITH hops AS (
    SELECT vin, ts_ms, lag(ts_ms) OVER w AS previous_ms,
           sin(radians(latitude - lag(latitude) OVER w) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
             * sin(radians(longitude - lag(longitude) OVER w) / 2) ** 2 AS haversine
    FROM fixes WINDOW w AS (PARTITION BY vin ORDER BY ts_ms)
)
SELECT vin, ts_ms, previous_ms, 2 * 6371 * asin(sqrt(least(haversine, 1))) AS distance_km,
       distance_km * 3600000 / (ts_ms - previous_ms) AS implied_kmh
FROM hops WHERE distance_km > 0.1 AND implied_kmh > 300

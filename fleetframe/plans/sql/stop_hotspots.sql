WITH RECURSIVE standing AS (
    SELECT vin, floor(latitude * 1000)::INT AS y, floor(longitude * 1000)::INT AS x
    FROM readings WHERE speed_kmh = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
), dense AS (
    SELECT y, x FROM standing GROUP BY ALL HAVING count(*) >= 3
), reaches AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT d.y, d.x, origin FROM reaches r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
), anchored AS (
    SELECT y, x, min(origin) AS anchor FROM reaches GROUP BY ALL
)
SELECT anchor[1] AS anchor_y, anchor[2] AS anchor_x, count(DISTINCT (y, x)) AS cells, count(*) AS stops,
       count(DISTINCT vin) AS vehicles
FROM anchored JOIN standing USING (y, x) GROUP BY anchor

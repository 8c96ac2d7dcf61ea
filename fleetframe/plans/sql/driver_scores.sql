WITH scored AS (
    SELECT vin, count(*) AS moving, count(*) FILTER (abs(accel_x) >= 3 OR abs(accel_y) >= 3) AS harsh,
           count(*) FILTER (speed_kmh > 120) AS speeding,
           greatest(0, 100 - (500 * harsh + 100 * speeding) // moving)::INT AS score
    FROM readings WHERE speed_kmh > 0 AND speed_kmh <= 180 GROUP BY vin HAVING count(*) >= 30
)
SELECT vin, fleet_id, moving, harsh, speeding, score,
       if(fleet_id IS NULL, NULL, rank() OVER (PARTITION BY fleet_id ORDER BY score DESC))::INT AS fleet_rank
FROM scored LEFT JOIN vehicles USING (vin)

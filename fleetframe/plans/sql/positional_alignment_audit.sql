WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY can_id ORDER BY ts_ms, record_id) AS rn FROM (SELECT DISTINCT * FROM sent)
)
SELECT o.sensor_type, count(*) AS pairs, count(*) FILTER (o.vin = s.vin) AS same_vehicle,
       count(*) FILTER (o.ts_ms = s.ts_ms) AS same_time,
       count(*) FILTER (o.vin = s.vin AND o.ts_ms = s.ts_ms) AS correct_pairs,
       max(abs(o.ts_ms - s.ts_ms)) AS max_offset_ms
FROM numbered s JOIN numbered o USING (rn) WHERE s.sensor_type = 'SPEED' AND o.sensor_type <> 'SPEED' GROUP BY ALL

WITH hard AS (SELECT * FROM readings WHERE accel_x BETWEEN -15 AND -4),
onsets AS (
    SELECT * FROM hard h
    WHERE NOT EXISTS (FROM hard e WHERE e.vin = h.vin AND h.ts_us - e.ts_us BETWEEN 1 AND 10000000)
)
SELECT r.vin, o.event_time AS trigger_time, r.event_time, r.speed_kmh, r.accel_x, r.accel_y, r.latitude, r.longitude
FROM onsets o JOIN readings r ON r.vin = o.vin AND abs(r.ts_us - o.ts_us) <= 10000000

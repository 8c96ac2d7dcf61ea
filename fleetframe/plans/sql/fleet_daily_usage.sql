WITH active AS (
    SELECT DISTINCT fleet_id, vin, date_trunc('minute', event_time) AS minute_start
    FROM sent JOIN vehicles USING (vin) WHERE fleet_id IS NOT NULL
)
SELECT fleet_id, minute_start::DATE AS event_date,
       (SELECT count(*) FROM vehicles v WHERE v.fleet_id = a.fleet_id) AS registered,
       count(DISTINCT vin) AS active_vehicles, count(*) AS active_minutes, max(at_once) AS peak_vehicles,
       first(minute_start ORDER BY at_once DESC, minute_start) AS peak_minute
FROM (SELECT *, count(*) OVER (PARTITION BY fleet_id, minute_start) AS at_once FROM active) a GROUP BY 1, 2

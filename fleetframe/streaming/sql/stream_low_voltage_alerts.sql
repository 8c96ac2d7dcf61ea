WITH volts AS (SELECT vin, event_time, battery_v FROM on_time_samples WHERE sensor_type = 'BATTERY'),
sags AS (
    SELECT vin, event_time,
           (SELECT min(r.event_time) FROM volts r
            WHERE r.vin = s.vin AND r.event_time > s.event_time AND r.battery_v >= 12.1) AS cleared_at
    FROM volts s WHERE battery_v < 11.8
), alerts AS (SELECT vin, min(event_time) AS opened_at, cleared_at FROM sags GROUP BY ALL)
SELECT vin, opened_at, cleared_at, count(*) AS samples, min(battery_v) AS min_battery_v
FROM alerts JOIN volts USING (vin) WHERE event_time >= opened_at AND (event_time >= cleared_at) IS NOT TRUE
GROUP BY ALL

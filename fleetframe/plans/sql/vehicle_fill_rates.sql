WITH heard AS (SELECT vin, list(sensor_type) AS sensors FROM samples GROUP BY vin, ts_ms)
SELECT vin, count(*) AS moments,
       100 * avg(('SPEED' IN sensors)::INT) AS speed_fill_pct, 100 * avg(('RPM' IN sensors)::INT) AS rpm_fill_pct,
       100 * avg(('FUEL' IN sensors)::INT) AS fuel_fill_pct, 100 * avg(('GPS' IN sensors)::INT) AS gps_fill_pct,
       100 * avg(('ACCEL' IN sensors)::INT) AS accel_fill_pct,
       100 * avg(('BATTERY' IN sensors)::INT) AS battery_fill_pct, 100 * avg((len(sensors) = 6)::INT) AS complete_pct
FROM heard GROUP BY vin

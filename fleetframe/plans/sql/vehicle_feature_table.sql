WITH dates AS (SELECT DISTINCT vin, event_time::DATE AS feature_date FROM samples)
SELECT vin, feature_date, model_name, count(*) FILTER (event_time::DATE = feature_date) AS samples_1d,
       count(*) AS samples_7d, count(DISTINCT event_time::DATE)::INT AS active_days_7d, avg(speed_kmh) AS avg_speed_7d,
       max(rpm) AS max_rpm_7d, avg(battery_v) AS avg_battery_v_7d, min(battery_v) AS min_battery_v_7d
FROM dates JOIN samples USING (vin) LEFT JOIN vehicles USING (vin)
WHERE feature_date - event_time::DATE BETWEEN 0 AND 6 GROUP BY ALL

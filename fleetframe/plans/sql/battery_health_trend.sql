WITH daily AS (
    SELECT vin, event_time::DATE AS seen, avg(battery_v) AS mean_v, min(battery_v) AS lowest
    FROM readings WHERE battery_v BETWEEN 6 AND 18 GROUP BY ALL
)
SELECT vin, count(*)::INT AS days_seen, max(seen) AS last_date, arg_max(mean_v, seen) AS last_mean_v,
       min(lowest) AS min_v, regr_slope(mean_v, seen - DATE '1970-01-01') AS slope_v_per_day
FROM daily GROUP BY vin HAVING count(*) >= 3

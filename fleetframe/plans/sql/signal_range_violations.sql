WITH names AS (
    SELECT unnest(['speed_kmh', 'rpm', 'fuel_pct', 'latitude', 'longitude',
                   'accel_x', 'accel_y', 'accel_z', 'battery_v', 'battery_soc']) AS signal_name
), measured AS (
    UNPIVOT valid ON speed_kmh, rpm, fuel_pct, latitude, longitude, accel_x, accel_y, accel_z, battery_v, battery_soc
    INTO NAME signal_name VALUE x
), judged AS (
    SELECT signal_name, vin, x, x < min_value AND NOT isnan(min_value) AS low,
           x > max_value AND NOT isnan(max_value) AS high
    FROM names LEFT JOIN measured USING (signal_name) LEFT JOIN can_signals USING (signal_name)
)
SELECT signal_name, count(x) AS samples, count(*) FILTER (low) AS below_min, count(*) FILTER (high) AS above_max,
       count(DISTINCT vin) FILTER (low OR high) AS vehicles_affected
FROM judged GROUP BY ALL

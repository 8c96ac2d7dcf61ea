WITH names AS (
    SELECT unnest(range(10)) AS number,
           unnest(['speed_kmh', 'rpm', 'fuel_pct', 'latitude', 'longitude',
                   'accel_x', 'accel_y', 'accel_z', 'battery_v', 'battery_soc']) AS signal_name
), trips AS (
    SELECT unnest(range(10)) AS number,
           unnest([speed_kmh, rpm, fuel_pct, latitude, longitude,
                   accel_x, accel_y, accel_z, battery_v, battery_soc]) AS original,
           unnest([raw_speed / 100, floor(raw_rpm / 4 + 0.5), round(raw_fuel * 100 / 255, 1),
                   (raw_lat - 9000000) / 100000, (raw_lon - 18000000) / 100000,
                   (raw_x - 8000) / 1000, (raw_y - 8000) / 1000, (raw_z - 8000) / 1000,
                   raw_volts / 100, raw_soc]) AS returned
    FROM encoded_readings
)
SELECT signal_name, count(returned) AS encoded, count(original) - count(returned) AS unencodable,
       avg(abs(returned - original)) AS mean_abs_error, max(abs(returned - original)) AS max_abs_error
FROM names LEFT JOIN trips USING (number) GROUP BY ALL

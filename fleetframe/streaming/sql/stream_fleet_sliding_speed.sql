WITH windowed AS (
    SELECT fleet_id, speed_kmh, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM on_time JOIN vehicles USING (vin) WHERE sensor_type = 'SPEED' AND fleet_id IS NOT NULL
)
SELECT fleet_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS frame_count,
       count(*) FILTER (speed_kmh > 120) AS speeding_frames, avg(speed_kmh) AS avg_speed_kmh,
       max(speed_kmh) AS max_speed_kmh
FROM windowed GROUP BY ALL

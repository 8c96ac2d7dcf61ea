SELECT count(*) AS total_records, min(event_time) AS oldest_event, max(event_time) AS latest_event,
       round(avg(speed_kmh), 2) AS avg_speed_kmh, round(avg(rpm)) AS avg_rpm, round(avg(fuel_pct), 1) AS avg_fuel_pct,
       round(avg(latitude), 5) AS avg_lat, round(avg(longitude), 5) AS avg_lon
FROM wide

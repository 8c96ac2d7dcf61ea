FROM (SELECT event_time, speed_kmh, rpm FROM wide) WHERE COLUMNS(*) IS NOT NULL ORDER BY ALL LIMIT 5000

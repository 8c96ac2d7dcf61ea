FROM (SELECT latitude AS lat, longitude AS lon, event_time FROM wide)
WHERE COLUMNS(*) IS NOT NULL ORDER BY event_time DESC, lat, lon LIMIT 10000

SELECT vin, max(event_time) AS last_event_time, max(processed_at) AS last_arrival,
       arg_max(COLUMNS('speed_kmh|rpm|fuel_pct|itude|accel_|battery_'), (ts_ms, record_id))
FROM sent WHERE event_time <= processed_at GROUP BY vin

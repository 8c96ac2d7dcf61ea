SELECT first(record_id ORDER BY processed_at, record_id) AS record_id, vin, lower(hex(payload)) AS payload_hex,
       min(processed_at) AS processed_at, count(*) AS deliveries, count(DISTINCT record_id) AS sends
FROM readable GROUP BY vin, payload

SELECT record_id, vin, processed_at, reason, octet_length(payload)::INT AS payload_bytes,
       lower(hex(payload)) AS payload_hex
FROM rejected

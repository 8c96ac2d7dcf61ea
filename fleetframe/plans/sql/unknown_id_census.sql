SELECT can_id, count(*) AS frame_count, count(DISTINCT vin) AS vehicles, count(DISTINCT bits) AS distinct_data,
       min(processed_at) AS first_seen, max(processed_at) AS last_seen,
       lower(lpad(hex(bit_or(bits) & bit_or(~bits)), 16, '0')) AS changing_bits_hex
FROM (SELECT DISTINCT *, ('0x' || data_hex)::UBIGINT AS bits FROM intact WHERE sensor_type = 'UNKNOWN') GROUP BY ALL

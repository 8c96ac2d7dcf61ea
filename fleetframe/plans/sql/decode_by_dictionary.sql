WITH usable AS MATERIALIZED (
    SELECT *, (divisor * 100)::HUGEINT AS d, (bias * 100)::HUGEINT AS c FROM can_signals
    WHERE byte_count BETWEEN 1 AND 4 AND start_byte >= 0 AND start_byte::BIGINT + byte_count <= 8
      AND divisor <> 0 AND places BETWEEN 0 AND 9
), fractions AS (
    SELECT *, ('0x' || substr(data_hex, 2 * start_byte + 1, 2 * byte_count))::BIGINT AS bits,
           1::BIGINT << (8 * byte_count) AS span, if(is_signed AND 2 * bits >= span, bits - span, bits) AS field,
           (field * 10000 + c * d) * (10 ** places)::HUGEINT AS top, 100 * d AS bottom
    FROM (SELECT DISTINCT * FROM intact) JOIN usable USING (can_id)
)
SELECT record_id, signal_name, vin, ts_ms,
       sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // (2 * abs(bottom))) / 10 ** places AS signal_value,
       unit_name
FROM fractions

WITH routed AS (
    SELECT *, ('0x' || md5(vin)[1:16])::UBIGINT::HUGEINT AS high, ('0x' || md5(vin)[17:32])::UBIGINT::HUGEINT AS low,
           ((high * 10 + ((low * 10) >> 64)) >> 64)::INT AS shard
    FROM records WHERE vin IS NOT NULL
), counted AS (
    SELECT shard, vin, count(*) OVER (PARTITION BY vin) AS of_vin,
           count(*) OVER (PARTITION BY shard, date_trunc('second', processed_at)) AS of_second
    FROM routed
)
SELECT shard, count(*) AS records, count(DISTINCT vin) AS vehicles, max(of_second) AS peak_records_per_sec,
       first(vin ORDER BY of_vin DESC, vin) AS top_vin, max(of_vin) AS top_vin_records
FROM counted GROUP BY shard

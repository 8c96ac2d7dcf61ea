WITH judged AS (SELECT vin, reason FROM rejected UNION ALL SELECT vin, 'valid' FROM valid)
SELECT vin, coalesce(vin IN (SELECT vin FROM vehicles), false) AS is_registered, count(*) AS records,
       count(*) FILTER (reason IN ('null_payload', 'length', 'ts_range')) AS unreadable,
       count(*) FILTER (reason = 'dlc') AS bad_dlc, count(*) FILTER (reason = 'checksum') AS bad_checksum,
       count(*) FILTER (reason = 'unknown_id') AS unknown_id, count(*) FILTER (reason = 'valid') AS valid_frames,
       100 * valid_frames / count(*) AS valid_pct
FROM judged GROUP BY vin

SELECT reason, count(*) AS records FROM (SELECT reason FROM rejected UNION ALL SELECT 'valid' FROM valid) GROUP BY ALL

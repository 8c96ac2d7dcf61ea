SELECT whole - (whole % 10 + 10) % 10 AS speed_bucket, count(*) AS record_count
FROM (SELECT floor(speed_kmh)::BIGINT AS whole FROM wide) WHERE whole IS NOT NULL GROUP BY ALL ORDER BY ALL

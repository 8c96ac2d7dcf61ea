SELECT cell_size, ((pair_0 * 65536 + pair_1) // cell_size)::INT AS cell_y,
       ((pair_2 * 65536 + pair_3) // cell_size)::INT AS cell_x,
       count(*) AS fixes, count(DISTINCT vin) AS vehicles, max(ts_ms) AS last_ts_ms
FROM (SELECT *, unnest([1000, 10000, 100000]) AS cell_size FROM fixes) GROUP BY ALL

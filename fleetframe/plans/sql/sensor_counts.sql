SELECT sensor_type, count(*) AS frame_count, count(DISTINCT vin) AS vehicles,
       100 * count(*) / (SELECT count(*) FROM readable) AS share_pct
FROM readable GROUP BY sensor_type

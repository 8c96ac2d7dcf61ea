SELECT count(*) AS total_records,
       coalesce(epoch_us(max(event_time)) - epoch_us(min(event_time)), 0) / 1e6 AS duration_sec,
       total_records / nullif(duration_sec, 0) AS records_per_sec,
       records_per_sec * 120 * 60 / 1048576 AS mb_per_min, mb_per_min * 1440 / 1048576 AS tb_per_day
FROM wide

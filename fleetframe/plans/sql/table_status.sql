SELECT 'can_frames' AS table_name, count(*) AS row_count,
       (SELECT count(*)::INT FROM (DESCRIBE can_frames)) AS column_count FROM can_frames
UNION ALL SELECT 'frame_extract', count(*), (SELECT count(*)::INT FROM (DESCRIBE frame_extract)) FROM frame_extract
UNION ALL SELECT 'wide_history', count(*), (SELECT count(*)::INT FROM (DESCRIBE wide_history)) FROM wide_history
UNION ALL SELECT 'summary_extract', count(*), (SELECT count(*)::INT FROM (DESCRIBE summary_extract))
FROM summary_extract

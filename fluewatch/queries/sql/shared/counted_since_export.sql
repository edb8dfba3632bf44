-- The export, and then the export with the late readings of its hours that were stored after it was taken.
-- uses: counted_in_export, all_counted = counted
SELECT * FROM counted_in_export
UNION ALL
SELECT 1, hour_start, signal_no, value FROM counted_in_export
UNION ALL
SELECT 1, hour_start, signal_no, value FROM all_counted
WHERE stored_at >= greatest(TIMESTAMP '2024-02-27 04:00:00', hour_start + INTERVAL 1 HOUR)
  AND hour_start IN (SELECT hour_start FROM counted_in_export)

-- The readings that reports count. run_id keeps several versions of a report apart.
-- uses: feed
SELECT 0 AS run_id, date_trunc('hour', ts) AS hour_start, signal_no, value, stored_at
FROM feed WHERE ts < date_trunc('hour', ts) + INTERVAL 3599 SECOND

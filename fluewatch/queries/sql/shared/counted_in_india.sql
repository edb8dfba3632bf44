-- Whole clock hours of a zone that is five and a half hours ahead of UTC.
-- uses: feed
SELECT 0 AS run_id, date_trunc('hour', ts + INTERVAL 330 MINUTE) - INTERVAL 330 MINUTE AS hour_start, signal_no, value
FROM feed WHERE ts IS NOT NULL

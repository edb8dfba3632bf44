-- uses: feed
SELECT 0 AS run_id, date_trunc('hour', ts + INTERVAL 330 MINUTE) - INTERVAL 330 MINUTE AS hour_start, signal_no, value
FROM feed WHERE ts < hour_start + INTERVAL 3599 SECOND AND stored_at < hour_start + INTERVAL 1 HOUR

-- uses: exported
SELECT 0 AS run_id, date_trunc('hour', ts) AS hour_start, signal_no, value
FROM exported WHERE ts < date_trunc('hour', ts) + INTERVAL 3599 SECOND

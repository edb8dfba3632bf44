-- uses: late_days
SELECT d.run_id, hour_start, signal_no, value
FROM all_counted JOIN late_days d ON stored_at < hour_start + INTERVAL 1 HOUR OR stored_at::DATE <= batch_day

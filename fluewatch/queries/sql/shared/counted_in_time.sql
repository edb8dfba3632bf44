-- uses: all_counted = counted
SELECT * FROM all_counted WHERE stored_at < hour_start + INTERVAL 1 HOUR

-- uses: all_counted = counted, runs
SELECT r.run_id, hour_start, signal_no, value
FROM all_counted JOIN runs r USING (hour_start) WHERE stored_at < fired_at

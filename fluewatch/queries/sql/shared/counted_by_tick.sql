-- uses: all_counted = counted, hour_ticks
SELECT * FROM all_counted JOIN hour_ticks USING (hour_start) WHERE stored_at < published_at

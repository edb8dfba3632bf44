-- uses: counted = counted_in_time, reports
SELECT * EXCLUDE (run_id) FROM reports

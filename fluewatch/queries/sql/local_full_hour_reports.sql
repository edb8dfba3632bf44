-- uses: counted = counted_in_india, reports
SELECT * EXCLUDE (run_id) FROM reports

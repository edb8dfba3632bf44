-- uses: counted = counted_in_export, reports
SELECT * EXCLUDE (run_id) FROM reports

-- uses: reports
SELECT * EXCLUDE (run_id) FROM reports

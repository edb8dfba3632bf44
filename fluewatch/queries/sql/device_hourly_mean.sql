-- uses: means
SELECT * EXCLUDE (run_id) FROM means

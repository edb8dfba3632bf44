-- uses: reports, requests
SELECT * EXCLUDE (run_id) FROM reports SEMI JOIN requests USING (report, customer_id)

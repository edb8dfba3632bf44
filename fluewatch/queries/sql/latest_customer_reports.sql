-- uses: latest_snapshot, requests
SELECT * FROM latest_snapshot SEMI JOIN requests USING (report, customer_id)

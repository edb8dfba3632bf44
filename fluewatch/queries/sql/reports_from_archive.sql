-- uses: reports
SELECT * EXCLUDE (run_id), if(hour_start < TIMESTAMP '2024-03-01', 'archive', 'raw') AS source FROM reports

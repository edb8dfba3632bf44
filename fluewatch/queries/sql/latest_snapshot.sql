-- uses: reports
SELECT * EXCLUDE (run_id) FROM reports WHERE hour_start = (SELECT max(hour_start) FROM reports)

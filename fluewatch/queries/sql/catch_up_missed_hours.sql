-- uses: reports, runs
SELECT * EXCLUDE (run_id) FROM reports
WHERE hour_start > (SELECT min(hour_start) FROM runs)
  AND hour_start < (SELECT max(hour_start) FROM runs)
  AND hour_start NOT IN (SELECT hour_start FROM runs)

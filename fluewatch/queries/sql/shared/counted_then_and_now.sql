-- uses: counted_in_time
SELECT * FROM counted_in_time
UNION ALL
SELECT * REPLACE (1 AS run_id) FROM all_counted

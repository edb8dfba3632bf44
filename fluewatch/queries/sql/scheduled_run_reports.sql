-- uses: counted = counted_by_run, reports
SELECT * FROM reports

-- uses: backfill_reports
SELECT * FROM backfill_reports WHERE hour_start = TIMESTAMP '2024-02-26 10:00:00'

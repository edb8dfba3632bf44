-- uses: counted = counted_since_export, emissions, restate_all_reports
SELECT * FROM restate_all_reports

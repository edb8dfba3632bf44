-- uses: counted = counted_in_india_in_time, emissions = emissions_as_of, reports
SELECT * EXCLUDE (run_id) FROM reports

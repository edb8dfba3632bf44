-- uses: counted = counted_then_and_now, emissions_as_of
SELECT * REPLACE (if(is_stack, emission, 0) AS emission) FROM as_if_stacks WHERE run_id = 0
UNION ALL
SELECT * FROM emissions_as_of WHERE run_id = 1

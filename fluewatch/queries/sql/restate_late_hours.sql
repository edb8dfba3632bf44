-- uses: counted = counted_then_and_now, emissions
SELECT *, CASE WHEN published IS NULL THEN 'added' ELSE 'revised' END AS change
FROM (
    SELECT hour_start, device_no, metric, (sum(emission) FILTER (run_id = 0))::DOUBLE AS published,
           (sum(emission) FILTER (run_id = 1))::DOUBLE AS restated
    FROM emissions GROUP BY ALL
) WHERE published IS DISTINCT FROM restated

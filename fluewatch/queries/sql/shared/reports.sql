-- uses: emissions
SELECT run_id, report, hour_start, customer_id, branch_factory, device_no,
       (sum(emission) FILTER (metric = 'so2'))::DOUBLE AS so2_emission,
       (sum(emission) FILTER (metric = 'nox'))::DOUBLE AS nox_emission,
       (sum(emission) FILTER (metric = 'tdc'))::DOUBLE AS tdc_emission
FROM (
    SELECT 'device' AS report, * REPLACE (owner_id AS customer_id, NULL AS branch_factory) FROM emissions
    UNION ALL
    SELECT 'branch', * REPLACE (NULL AS device_no) FROM emissions WHERE branch_factory IS NOT NULL
    UNION ALL
    SELECT 'factory', * REPLACE (NULL AS device_no, NULL AS branch_factory) FROM emissions
) GROUP BY ALL

-- uses: emissions
SELECT 'device' AS level, hour_start, customer_id, branch_factory, device_no, metric, emission::DOUBLE AS emission,
       1::BIGINT AS n_devices
FROM emissions
UNION ALL
SELECT 'branch', hour_start, customer_id, branch_factory, NULL, metric, sum(emission)::DOUBLE, count(*)
FROM emissions WHERE branch_factory IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'factory', hour_start, customer_id, NULL, NULL, metric, sum(emission)::DOUBLE, count(*)
FROM emissions GROUP BY ALL

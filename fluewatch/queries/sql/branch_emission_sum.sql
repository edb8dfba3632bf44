-- uses: emissions
SELECT hour_start, customer_id, branch_factory, metric, sum(emission)::DOUBLE AS emission
FROM emissions WHERE branch_factory IS NOT NULL GROUP BY ALL

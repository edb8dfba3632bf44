-- uses: emissions
SELECT DISTINCT hour_start, branch_factory, customer_id FROM emissions WHERE branch_factory IS NOT NULL

-- uses: emissions
SELECT hour_start, customer_id, device_no, metric, emission::DOUBLE AS emission, branch_factory FROM emissions

-- uses: emissions
SELECT hour_start, customer_id, device_no, metric, mean_value, flow FROM emissions

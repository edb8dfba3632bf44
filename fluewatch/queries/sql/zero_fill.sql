-- uses: emissions
SELECT hour_start, customer_id, device_no, metric, coalesce(mean_value, 0) AS mean_value, coalesce(flow, 0) AS flow,
       coalesce(rate, 0) AS emission
FROM emissions

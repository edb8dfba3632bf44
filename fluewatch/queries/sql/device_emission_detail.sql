-- uses: emissions
SELECT hour_start, customer_id, device_no, metric, device_name, coalesce(mean_value, 0) AS concentration,
       coalesce(flow, 0) AS flow, coalesce(rate, 0) AS emission
FROM emissions

-- uses: emissions, flow_signals_on_stacks
SELECT hour_start, customer_id, device_no, metric,
       CASE WHEN device_no IS NULL THEN 'unlinked' WHEN is_stack IS NULL THEN 'unregistered'
            WHEN NOT is_stack THEN 'not_stack'
            WHEN device_no NOT IN (SELECT device_no FROM flow_signals_on_stacks) THEN 'no_flow_signal'
            WHEN flow IS NULL THEN 'no_flow_reading' WHEN mean_value IS NULL THEN 'no_concentration'
            ELSE 'measured_zero' END AS cause
FROM emissions WHERE emission = 0

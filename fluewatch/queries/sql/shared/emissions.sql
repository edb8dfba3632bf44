-- rate is the rounded product of the two means; emission is the same as an exact decimal, 0 if missing.
-- uses: means, flows, device_register
SELECT m.*, f.flow, d.device_name, d.branch_factory, d.customer_id AS owner_id, d.is_stack,
       m.mean_value * f.flow / 1000 * 10000 AS scaled,
       CASE WHEN abs(scaled - trunc(scaled)) = 0.5 THEN 2 * round(scaled / 2) ELSE round(scaled) END / 10000 AS rate,
       coalesce(rate, 0)::DECIMAL(38, 4) AS emission
FROM means m
LEFT JOIN flows f ON f.run_id = m.run_id AND f.hour_start = m.hour_start AND f.device_no = m.device_no
LEFT JOIN device_register d ON d.device_no = m.device_no
WHERE m.metric <> 'gasflow'

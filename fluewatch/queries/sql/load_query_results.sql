-- uses: signals_by_category
SELECT metric AS query_name, signal_no, signal_name, customer_id, device_no, signal_type,
       NULL::VARCHAR AS device_name, NULL::VARCHAR AS branch_factory
FROM signals_by_category LEFT JOIN t_device_signal USING (signal_no)
WHERE metric <> 'gasflow' OR device_no IN (SELECT device_no FROM t_device WHERE type_id = 1539730750575002)
UNION ALL
SELECT 'devices', NULL, NULL, customer_id, device_no, NULL, device_name, branch_factory FROM t_device

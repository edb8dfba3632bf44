-- uses: signals_by_category, links, device_register
WITH placed AS (
    SELECT s.*, l.device_no, d.is_stack, d.customer_id AS owner_id
    FROM signals_by_category s LEFT JOIN links l USING (signal_no) LEFT JOIN device_register d USING (device_no)
)
SELECT * FROM (
    SELECT 'no_name' AS issue, signal_no AS subject FROM placed WHERE signal_name IS NULL
    UNION SELECT 'no_customer', signal_no FROM placed WHERE customer_id IS NULL
    UNION SELECT 'conflicting_signal', signal_no FROM (SELECT DISTINCT * FROM signals_by_category)
          GROUP BY signal_no HAVING count(*) > 1
    UNION SELECT 'unlinked', signal_no FROM placed WHERE device_no IS NULL
    UNION SELECT 'shared_signal', signal_no FROM placed GROUP BY signal_no HAVING count(DISTINCT device_no) > 1
    UNION SELECT 'flow_off_stack', signal_no FROM placed
          WHERE metric = 'gasflow' AND device_no IS NOT NULL AND is_stack IS NOT TRUE
    UNION SELECT 'owner_mismatch', signal_no FROM placed WHERE customer_id <> owner_id
    UNION SELECT 'unknown_signal', signal_no FROM links ANTI JOIN t_signal USING (signal_no)
    UNION SELECT 'conflicting_device', device_no FROM t_device ANTI JOIN device_register USING (device_no)
    UNION SELECT 'unknown_device', device_no FROM links ANTI JOIN t_device USING (device_no)
    UNION SELECT 'no_branch', device_no FROM device_register WHERE branch_factory IS NULL
) WHERE subject IS NOT NULL

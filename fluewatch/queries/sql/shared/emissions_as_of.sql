-- The device emissions under the version that each device had when the hour ended.
-- uses: sensors = signal_device_join, as_if_stacks = emissions, device_history
SELECT e.* REPLACE (h.branch_factory AS branch_factory, h.customer_id AS owner_id,
                    if(h.type_id = 1539730750575002, emission, 0) AS emission)
FROM as_if_stacks e
LEFT JOIN device_history h ON h.device_no = e.device_no
    AND coalesce(valid_from <= hour_start + INTERVAL 1 HOUR, true)
    AND coalesce(valid_to > hour_start + INTERVAL 1 HOUR, true)

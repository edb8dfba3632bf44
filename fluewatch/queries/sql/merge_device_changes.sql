-- uses: device_register, edits
SELECT device_no, device_name, branch_factory, customer_id, type_id, NULL::BIGINT AS last_change_id
FROM device_register ANTI JOIN edits USING (device_no)
UNION ALL
SELECT device_no, device_name, branch_factory, customer_id, type_id, change_id FROM edits
QUALIFY row_number() OVER (PARTITION BY device_no ORDER BY changed_at DESC, change_id DESC) = 1 AND op = 'upsert'

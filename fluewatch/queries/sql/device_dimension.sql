-- uses: device_register
SELECT device_no, device_name, branch_factory, customer_id FROM device_register

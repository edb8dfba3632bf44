-- uses: device_register
SELECT device_no FROM device_register WHERE is_stack

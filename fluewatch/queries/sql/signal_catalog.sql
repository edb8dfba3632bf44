-- uses: signal_device_join, stack_devices
SELECT * FROM signal_device_join WHERE metric <> 'gasflow' OR device_no IN (SELECT device_no FROM stack_devices)

SELECT DISTINCT signal_no, device_no FROM t_device_signal WHERE signal_no IS NOT NULL AND device_no IS NOT NULL

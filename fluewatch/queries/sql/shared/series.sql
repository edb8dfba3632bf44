-- The hourly means that have a device and a value.
-- uses: means
SELECT * FROM means WHERE device_no IS NOT NULL AND mean_value IS NOT NULL

-- uses: reports
SELECT hour_start, device_no, so2_emission, nox_emission, tdc_emission, customer_id FROM reports WHERE report = 'device'

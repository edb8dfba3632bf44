-- uses: latest_customer_reports
SELECT hour_start, device_no, so2_emission, nox_emission, tdc_emission, customer_id
FROM latest_customer_reports WHERE report = 'device'

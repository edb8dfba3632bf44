-- uses: latest_customer_reports
SELECT hour_start, customer_id, so2_emission, nox_emission, tdc_emission
FROM latest_customer_reports WHERE report = 'factory'

-- uses: reports
SELECT hour_start, customer_id, so2_emission, nox_emission, tdc_emission FROM reports WHERE report = 'factory'

-- uses: latest_customer_reports
SELECT hour_start, branch_factory, so2_emission, nox_emission, tdc_emission, customer_id
FROM latest_customer_reports WHERE report = 'branch'

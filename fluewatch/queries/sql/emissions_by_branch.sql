-- uses: reports
SELECT hour_start, branch_factory, so2_emission, nox_emission, tdc_emission, customer_id
FROM reports WHERE report = 'branch'

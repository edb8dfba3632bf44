-- uses: counted = counted_by_late_day, reports
SELECT * EXCLUDE (run_id),
       run_id = max(run_id) OVER (PARTITION BY report, hour_start, customer_id, branch_factory, device_no) AS is_current
FROM (
    SELECT * FROM reports JOIN late_days USING (run_id)
    QUALIFY [so2_emission, nox_emission, tdc_emission] IS DISTINCT FROM lag([so2_emission, nox_emission, tdc_emission])
        OVER (PARTITION BY report, hour_start, customer_id, branch_factory, device_no ORDER BY run_id)
)

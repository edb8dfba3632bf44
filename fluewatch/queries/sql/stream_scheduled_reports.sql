-- uses: counted = counted_by_tick, reports
SELECT coalesce(report, 'empty') AS report, hour_start, customer_id, branch_factory, device_no,
       so2_emission, nox_emission, tdc_emission, published_at
FROM hour_ticks LEFT JOIN reports USING (hour_start)

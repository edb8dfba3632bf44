-- uses: sensors = signal_device_join, emissions, device_history
SELECT hour_start, h.branch_factory,
       (sum(emission * was_stack) FILTER (metric = 'so2'))::DOUBLE AS so2_emission,
       (sum(emission * was_stack) FILTER (metric = 'nox'))::DOUBLE AS nox_emission,
       (sum(emission * was_stack) FILTER (metric = 'tdc'))::DOUBLE AS tdc_emission,
       e.customer_id
FROM emissions e
JOIN (SELECT *, (type_id IS NOT DISTINCT FROM 1539730750575002)::INT AS was_stack FROM device_history) h
    USING (device_no)
WHERE h.branch_factory IS NOT NULL
  AND coalesce(valid_from <= hour_start + INTERVAL 1 HOUR, true)
  AND coalesce(valid_to > hour_start + INTERVAL 1 HOUR, true)
GROUP BY ALL

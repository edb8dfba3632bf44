-- uses: reports
WITH leaver AS (
    SELECT customer_id FROM t_signal WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), own_signals AS (
    SELECT signal_no FROM t_signal EXCEPT SELECT signal_no FROM t_signal ANTI JOIN leaver USING (customer_id)
), own_devices AS (
    SELECT device_no FROM t_device EXCEPT SELECT device_no FROM t_device ANTI JOIN leaver USING (customer_id)
), stored(table_name, goes) AS (
    SELECT 'readings', signal_no IN (FROM own_signals) FROM readings
    UNION ALL SELECT 't_signal', customer_id IN (FROM leaver) FROM t_signal
    UNION ALL SELECT 't_device', customer_id IN (FROM leaver) FROM t_device
    UNION ALL SELECT 't_device_signal', signal_no IN (FROM own_signals) OR device_no IN (FROM own_devices)
    FROM t_device_signal
    UNION ALL SELECT 'emissions_by_' || report, customer_id IN (FROM leaver) FROM reports
)
SELECT table_name, count(stored.table_name) AS n_before, count(*) FILTER (goes) AS n_deleted,
       n_before - n_deleted AS n_after
FROM unnest(['readings', 't_signal', 't_device_signal', 't_device',
             'emissions_by_device', 'emissions_by_branch', 'emissions_by_factory']) names(table_name)
LEFT JOIN stored USING (table_name) GROUP BY table_name

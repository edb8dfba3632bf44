-- uses: feed, signal_catalog
SELECT stored_at::DATE AS day,
       CASE WHEN signal_no IS NULL OR ts IS NULL THEN 'no_key'
            WHEN NOT EXISTS (FROM t_signal s WHERE s.signal_no = f.signal_no) THEN 'unknown_signal'
            WHEN NOT EXISTS (FROM signals_by_category s WHERE s.signal_no = f.signal_no) THEN 'other_category'
            WHEN NOT EXISTS (FROM signals_by_category s WHERE s.signal_no = f.signal_no AND customer_id IS NOT NULL)
                THEN 'no_customer'
            WHEN NOT EXISTS (FROM signals_by_category s
                             WHERE s.signal_no = f.signal_no AND customer_id IS NOT NULL AND signal_name IS NOT NULL)
                THEN 'no_name'
            WHEN NOT EXISTS (FROM outlet_signals s WHERE s.signal_no = f.signal_no) THEN 'inlet'
            WHEN NOT EXISTS (FROM signal_catalog s WHERE s.signal_no = f.signal_no) THEN 'flow_off_stack'
            WHEN minute(ts) = 59 AND second(ts) = 59 THEN 'last_second'
            WHEN value IS NULL THEN 'bad_value' ELSE 'counted' END AS reason,
       count(*) AS n_readings, count(DISTINCT signal_no) AS n_signals
FROM feed f GROUP BY 1, 2

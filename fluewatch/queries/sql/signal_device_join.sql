-- uses: outlet_signals, links
SELECT signal_no, metric, customer_id, device_no FROM outlet_signals LEFT JOIN links USING (signal_no)

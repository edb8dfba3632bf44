-- uses: feed, signal_catalog
SELECT signal_no, ts, value, metric, customer_id, device_no
FROM feed JOIN signal_catalog USING (signal_no) WHERE ts IS NOT NULL

-- uses: feed
SELECT signal_no, ts, stored_at, value,
       CASE WHEN signal_no IS NULL THEN 'no_signal' WHEN ts IS NULL THEN 'no_time' WHEN val IS NULL THEN 'no_value'
            WHEN value IS NULL THEN 'not_numeric' ELSE 'valid' END AS status
FROM feed

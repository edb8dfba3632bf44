-- uses: feed
SELECT signal_no, ts, signal_no || (epoch_us(ts) // 1000000) AS row_key FROM feed
WHERE signal_no IS NOT NULL AND epoch_us(ts) // 1000000 BETWEEN 1000000000 AND 9999999999

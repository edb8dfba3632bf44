-- uses: feed
SELECT signal_no, ts, val FROM feed
WHERE signal_no IN (SELECT signal_no FROM t_signal WHERE category_id = 17)
  AND ts >= TIMESTAMP '2024-02-28 22:00:00' AND ts < TIMESTAMP '2024-02-29 01:59:59'

-- uses: feed, signal_catalog
SELECT signal_no, ts, val, stored_at, date_trunc('hour', ts) AS hour_start,
       (epoch_us(stored_at) - epoch_us(date_trunc('hour', ts))) // 1000000 - 3600 AS late_seconds,
       value IS NOT NULL AND ts < date_trunc('hour', ts) + INTERVAL 3599 SECOND
           AND signal_no IN (SELECT signal_no FROM signal_catalog) AS would_count
FROM feed WHERE signal_no IS NOT NULL AND stored_at >= date_trunc('hour', ts) + INTERVAL 1 HOUR

-- uses: feed
SELECT signal_no, date_trunc('hour', ts) AS hour_start, minute(ts) = 59 AND second(ts) = 59 AS last_second,
       count(*) AS n_rows, count(value) AS n_valid, sum(value) AS value_sum,
       first(value ORDER BY ts, stored_at DESC, value DESC) FILTER (value IS NOT NULL) AS first_value,
       first(value ORDER BY ts DESC, stored_at DESC, value DESC) FILTER (value IS NOT NULL) AS last_value
FROM feed WHERE signal_no IS NOT NULL AND ts < TIMESTAMP '2024-03-01 00:00:00' GROUP BY 1, 2, 3

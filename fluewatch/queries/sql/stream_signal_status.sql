-- uses: feed
SELECT signal_no, count(*) AS n_readings, max(stored_at) AS last_stored_at,
       max(ts) FILTER (value IS NOT NULL) AS last_ts,
       first(value ORDER BY ts DESC, stored_at DESC, value DESC) FILTER (ts IS NOT NULL AND value IS NOT NULL)
           AS last_value,
       max(stored_at) < (SELECT max(stored_at) FROM feed) - INTERVAL 2 HOUR AS is_quiet
FROM feed WHERE signal_no IS NOT NULL GROUP BY signal_no

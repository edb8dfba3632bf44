-- uses: feed
SELECT signal_no || (epoch_us(ts) // 1000000) AS row_key, first(val ORDER BY stored_at DESC, val DESC) AS val,
       count(*) AS n_versions
FROM feed
WHERE signal_no IS NOT NULL AND val IS NOT NULL AND epoch_us(ts) // 1000000 BETWEEN 1000000000 AND 9999999999
GROUP BY 1

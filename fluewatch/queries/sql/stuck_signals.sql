-- uses: samples
SELECT signal_no, min(ts) AS run_start, max(ts) AS run_end, value, count(*) AS n_samples
FROM (
    SELECT *, row_number() OVER (PARTITION BY signal_no ORDER BY ts)
            - row_number() OVER (PARTITION BY signal_no, value ORDER BY ts) AS run
    FROM samples
)
WHERE value <> 0 GROUP BY signal_no, value, run HAVING count(*) >= 5 AND max(ts) >= min(ts) + INTERVAL 3 HOUR

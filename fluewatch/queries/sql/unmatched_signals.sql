-- uses: feed, signal_catalog
WITH spellings AS (
    SELECT signal_no,
           translate(trim(signal_no, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT signal_no FROM t_signal UNION SELECT signal_no FROM feed)
), likely AS (
    SELECT loose, min(signal_no) AS likely_signal_no FROM spellings SEMI JOIN t_signal USING (signal_no) GROUP BY loose
)
SELECT signal_no, 'uncatalogued' AS kind, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
       likely_signal_no
FROM feed ANTI JOIN t_signal USING (signal_no) JOIN spellings USING (signal_no) LEFT JOIN likely USING (loose)
GROUP BY ALL
UNION
SELECT signal_no, 'silent', 0, NULL, NULL, NULL FROM signal_catalog ANTI JOIN feed USING (signal_no)

-- uses: exported, feed_seconds
SELECT signal_no,
       count(*) FILTER (s.ts = f.ts AND s.value IS NOT DISTINCT FROM f.value) AS n_same,
       count(*) FILTER (s.ts = f.ts AND s.value IS DISTINCT FROM f.value) AS n_different,
       count(*) FILTER (f.ts IS NULL) AS n_store_only,
       count(*) FILTER (s.ts IS NULL) AS n_feed_only
FROM exported s FULL JOIN feed_seconds f USING (signal_no, ts)
WHERE ts >= TIMESTAMP '2024-02-27 00:00:00' AND ts < TIMESTAMP '2024-02-27 04:00:00' GROUP BY 1

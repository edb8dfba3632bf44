-- uses: valid
WITH neighbours AS (
    SELECT signal_no, ts AS gap_start, lead(ts) OVER (PARTITION BY signal_no ORDER BY ts) AS gap_end FROM valid
), gaps AS (
    SELECT * FROM neighbours WHERE gap_end > gap_start + INTERVAL 2 HOUR
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds,
       (SELECT count(*) FROM feed f WHERE f.signal_no = g.signal_no AND ts > gap_start AND ts < gap_end) AS n_invalid
FROM gaps g

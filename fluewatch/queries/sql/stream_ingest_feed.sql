-- uses: valid
SELECT signal_no, ts, value, min(stored_at) AS first_stored_at FROM valid GROUP BY ALL

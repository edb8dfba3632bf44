-- One valid reading per sensor and instant.
-- uses: valid
SELECT signal_no, ts, value FROM valid
QUALIFY row_number() OVER (PARTITION BY signal_no, ts ORDER BY stored_at DESC, value DESC) = 1

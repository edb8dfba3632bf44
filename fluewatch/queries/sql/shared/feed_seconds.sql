-- One feed reading per sensor and whole second.
-- uses: feed
SELECT signal_no, date_trunc('second', ts) AS ts, val, value FROM feed
WHERE signal_no IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY signal_no, date_trunc('second', ts) ORDER BY stored_at DESC, val DESC NULLS LAST) = 1

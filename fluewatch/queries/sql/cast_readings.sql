-- uses: feed
SELECT signal_no, ts, val, value FROM feed

-- uses: feed
SELECT * FROM feed WHERE signal_no IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL

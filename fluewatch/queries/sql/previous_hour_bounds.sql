-- uses: runs, feed
SELECT *, (SELECT count(signal_no) FROM feed WHERE ts >= hour_start AND ts < scan_stop) AS n_readings FROM runs

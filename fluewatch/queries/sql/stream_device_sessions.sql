-- uses: feed, signal_catalog
WITH marked AS (
    SELECT device_no, ts, ts > lag(ts) OVER (PARTITION BY device_no ORDER BY ts) + INTERVAL 90 MINUTE AS follows_gap
    FROM feed JOIN (SELECT DISTINCT signal_no, device_no FROM signal_catalog) USING (signal_no)
    WHERE ts IS NOT NULL AND device_no IS NOT NULL
)
SELECT device_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY device_no ORDER BY ts) AS session FROM marked)
GROUP BY device_no, session

-- uses: valid, signal_catalog
WITH hourly AS (
    SELECT device_no, metric, signal_no, date_trunc('hour', ts) AS hour_start,
           sum(value)::VARCHAR::DOUBLE / count(*) AS mean
    FROM valid JOIN (SELECT DISTINCT signal_no, metric, device_no FROM signal_catalog) USING (signal_no) GROUP BY ALL
)
SELECT device_no, metric, a.signal_no AS signal_a, b.signal_no AS signal_b, count(*) AS n_hours,
       avg(a.mean) AS mean_a, avg(b.mean) AS mean_b,
       avg(abs(a.mean - b.mean)) AS mean_abs_diff, max(abs(a.mean - b.mean)) AS max_abs_diff
FROM hourly a JOIN hourly b USING (device_no, metric, hour_start) WHERE a.signal_no < b.signal_no GROUP BY ALL

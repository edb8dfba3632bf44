-- uses: valid, signal_catalog
SELECT window_start, device_no, metric, count(*) AS n_readings, sum(value)::VARCHAR::DOUBLE / count(*) AS mean_value,
       max(value)::VARCHAR::DOUBLE AS max_value
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM valid)
JOIN (SELECT DISTINCT signal_no, metric, device_no FROM signal_catalog) USING (signal_no)
WHERE metric <> 'gasflow' AND device_no IS NOT NULL AND stored_at < window_start + INTERVAL 70 MINUTE GROUP BY 1, 2, 3

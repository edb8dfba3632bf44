-- uses: counted, sensors = signal_catalog
SELECT run_id, hour_start, device_no, sum(value)::VARCHAR::DOUBLE / count(*) AS flow
FROM counted JOIN sensors USING (signal_no) WHERE metric = 'gasflow' AND value IS NOT NULL GROUP BY ALL

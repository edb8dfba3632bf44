-- uses: signals_by_category, links
SELECT DISTINCT signal_no, metric, customer_id, device_no
FROM signals_by_category JOIN links USING (signal_no)
WHERE customer_id IS NOT NULL AND metric <> 'gasflow' AND regexp_matches(signal_name, '进口|入口')

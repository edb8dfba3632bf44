-- uses: signals_by_category
SELECT DISTINCT signal_no, metric, customer_id FROM signals_by_category
WHERE signal_no IS NOT NULL AND customer_id IS NOT NULL AND NOT regexp_matches(signal_name, '进口|入口')

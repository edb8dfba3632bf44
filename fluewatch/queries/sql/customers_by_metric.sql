-- uses: signals_by_category
SELECT metric, customer_id, count(DISTINCT signal_no) AS n_signals
FROM signals_by_category WHERE customer_id IS NOT NULL GROUP BY ALL

-- uses: signals_by_category
SELECT DISTINCT metric, customer_id FROM signals_by_category WHERE customer_id IS NOT NULL

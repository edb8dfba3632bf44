-- uses: emissions
WITH totals AS (
    SELECT hour_start::DATE AS day, customer_id, metric, device_no, device_name, sum(emission) AS amount
    FROM emissions WHERE device_no IS NOT NULL GROUP BY ALL HAVING sum(emission) > 0
)
SELECT day, customer_id, metric,
       (row_number() OVER (PARTITION BY day, customer_id, metric ORDER BY amount DESC, device_no))::INT AS position,
       device_no, device_name, amount::DOUBLE AS total,
       amount::DOUBLE / (sum(amount) OVER (PARTITION BY day, customer_id, metric))::DOUBLE AS share
FROM totals QUALIFY position <= 5

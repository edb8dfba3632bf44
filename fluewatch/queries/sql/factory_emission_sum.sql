-- uses: emissions
SELECT hour_start, customer_id, metric, sum(emission)::DOUBLE AS emission FROM emissions GROUP BY ALL

-- uses: emissions
WITH as_customer AS (
    SELECT hour_start, customer_id, metric, sum(emission) AS factory,
           sum(emission) FILTER (branch_factory IS NOT NULL) AS branch
    FROM emissions GROUP BY ALL
), as_owner AS (
    SELECT hour_start, owner_id AS customer_id, metric, sum(emission) AS device
    FROM emissions WHERE owner_id IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT * REPLACE (coalesce(factory, 0) AS factory, coalesce(branch, 0) AS branch, coalesce(device, 0) AS device)
    FROM as_customer FULL JOIN as_owner USING (hour_start, customer_id, metric)
)
SELECT hour_start, customer_id, metric, factory::DOUBLE AS factory_total, branch::DOUBLE AS branch_total,
       device::DOUBLE AS device_total, (factory - branch)::DOUBLE AS unbranched, (factory - device)::DOUBLE AS owner_gap
FROM totals WHERE factory <> branch OR factory <> device

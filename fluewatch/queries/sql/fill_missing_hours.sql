-- uses: series
WITH neighbours AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER w) AS distance, lead(mean_value) OVER w AS next_mean
    FROM series WINDOW w AS (PARTITION BY customer_id, device_no, metric ORDER BY hour_start)
)
SELECT hour_start, customer_id, device_no, metric, mean_value AS value, false AS filled FROM series
UNION ALL
SELECT hour_start + to_hours(step), customer_id, device_no, metric,
       mean_value + (next_mean - mean_value) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance <= 7)

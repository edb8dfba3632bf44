-- uses: series, inlets
WITH inlet_means AS (
    SELECT hour_start, customer_id, device_no, metric, sum(value)::VARCHAR::DOUBLE / count(*) AS inlet_mean
    FROM counted JOIN inlets USING (signal_no) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT hour_start, customer_id, device_no, metric, inlet_mean, mean_value AS outlet_mean,
       CASE WHEN inlet_mean > 0 THEN 1 - mean_value / inlet_mean END AS efficiency
FROM inlet_means JOIN series USING (hour_start, customer_id, device_no, metric)

-- An alert is the first third-hour-in-a-row among those that the same later hour would clear.
-- uses: counted = counted_in_time, limit_exceedances
WITH recoveries AS (
    SELECT * FROM series ANTI JOIN limit_exceedances USING (hour_start, customer_id, device_no, metric)
), third_hours AS (
    SELECT * FROM limit_exceedances
    QUALIFY lag(hour_start, 2) OVER (PARTITION BY customer_id, device_no, metric ORDER BY hour_start)
            = hour_start - INTERVAL 2 HOUR
)
SELECT t.customer_id, t.device_no, t.metric, min(t.hour_start) AS raised_hour, r.hour_start AS cleared_hour,
       arg_min(t.mean_value, t.hour_start) AS raised_mean
FROM third_hours t ASOF LEFT JOIN recoveries r
    ON r.customer_id = t.customer_id AND r.device_no = t.device_no AND r.metric = t.metric
   AND r.hour_start > t.hour_start
GROUP BY 1, 2, 3, 5

-- uses: series
SELECT hour_start, customer_id, device_no, metric, (count(*) OVER w)::INT AS n_hours,
       avg(mean_value) OVER w AS rolling_mean, max(mean_value) OVER w AS rolling_max
FROM series WHERE metric <> 'gasflow'
WINDOW w AS (PARTITION BY customer_id, device_no, metric ORDER BY hour_start
             RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)

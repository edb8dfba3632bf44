-- uses: counted = counted_in_export, emissions, signals_by_category
WITH old_means AS (
    SELECT hour_start, customer_id, device_no, metric, sum(value)::VARCHAR::DOUBLE / nullif(count(value), 0) AS mean
    FROM counted JOIN signals_by_category USING (signal_no) LEFT JOIN t_device_signal USING (signal_no)
    WHERE customer_id IS NOT NULL AND NOT regexp_matches(signal_name, '进口|入口')
      AND (metric <> 'gasflow' OR device_no IN (SELECT device_no FROM t_device WHERE type_id = 1539730750575002))
    GROUP BY ALL
), old_rates AS (
    SELECT m.hour_start, m.customer_id, m.metric, m.mean * f.mean / 1000 * 10000 AS scaled,
           CASE WHEN abs(scaled - trunc(scaled)) = 0.5 THEN 2 * round(scaled / 2) ELSE round(scaled) END / 10000 AS rate
    FROM old_means m
    LEFT JOIN old_means f ON f.metric = 'gasflow' AND f.hour_start = m.hour_start AND f.device_no = m.device_no
    WHERE m.metric <> 'gasflow'
)
SELECT hour_start, customer_id, metric, was::DOUBLE AS old_emission, now::DOUBLE AS new_emission,
       (now - was)::DOUBLE AS difference
FROM (SELECT hour_start, customer_id, metric, sum(coalesce(rate, 0)::DECIMAL(38, 4)) AS was FROM old_rates GROUP BY ALL)
JOIN (SELECT hour_start, customer_id, metric, sum(emission) AS now FROM emissions GROUP BY ALL)
    USING (hour_start, customer_id, metric)
WHERE was <> now

-- uses: means
WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT ts::DATE) FROM feed WHERE ts IS NOT NULL)) AS day, *
    FROM (SELECT DISTINCT customer_id, device_no, metric FROM sensors WHERE device_no IS NOT NULL)
)
SELECT day, customer_id, device_no, metric, count(mean_value)::INT AS valid_hours,
       (count(n_rows) - count(mean_value))::INT AS invalid_hours, (24 - count(n_rows))::INT AS silent_hours,
       count(mean_value) / 24 AS capture_rate
FROM expected LEFT JOIN (SELECT *, hour_start::DATE AS day FROM means) USING (day, customer_id, device_no, metric)
GROUP BY 1, 2, 3, 4

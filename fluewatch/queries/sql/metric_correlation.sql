-- uses: series
SELECT customer_id, device_no, a.metric AS metric_a, b.metric AS metric_b, count(*) AS n_hours,
       CASE WHEN count(DISTINCT a.mean_value) > 1 AND count(DISTINCT b.mean_value) > 1
            THEN corr(a.mean_value, b.mean_value) END AS correlation
FROM series a JOIN series b USING (hour_start, customer_id, device_no)
WHERE a.metric < b.metric GROUP BY 1, 2, 3, 4 HAVING count(*) >= 24

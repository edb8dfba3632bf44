-- Local time is eight hours ahead of UTC.
-- uses: factory_emission_sum
WITH days AS (
    SELECT customer_id, metric, (hour_start + INTERVAL 8 HOUR)::DATE AS day, count(*)::INT AS n_hours,
           sum(emission::DECIMAL(38, 4)) AS total, first(hour_start ORDER BY emission DESC, hour_start) AS peak_hour
    FROM factory_emission_sum GROUP BY 1, 2, 3
)
SELECT customer_id, metric, day, n_hours, total::DOUBLE AS day_total, peak_hour,
       (sum(total) OVER (PARTITION BY customer_id, metric, date_trunc('month', day) ORDER BY day))::DOUBLE
           AS month_to_date
FROM days

-- Local time is eight hours ahead of UTC.
-- uses: factory_emission_sum
WITH overall AS (
    SELECT customer_id, metric, sum(emission::DECIMAL(38, 4))::DOUBLE / count(*) AS average
    FROM factory_emission_sum GROUP BY 1, 2
)
SELECT customer_id, metric, hour(hour_start + INTERVAL 8 HOUR)::INT AS local_hour, count(*) AS n_days,
       sum(emission::DECIMAL(38, 4))::DOUBLE / count(*) AS mean_emission, median(emission) AS median_emission,
       CASE WHEN average > 0 THEN mean_emission / average END AS relative_level
FROM factory_emission_sum JOIN overall USING (customer_id, metric) GROUP BY 1, 2, 3, average

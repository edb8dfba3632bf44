-- uses: branch_emission_sum
SELECT *, CASE WHEN previous_total > 0 THEN (total - previous_total) / previous_total END AS change_ratio
FROM (
    SELECT later.hour_start::DATE AS day, customer_id, branch_factory, metric, count(*)::INT AS n_hours,
           sum(later.emission::DECIMAL(38, 4))::DOUBLE AS total,
           sum(earlier.emission::DECIMAL(38, 4))::DOUBLE AS previous_total
    FROM branch_emission_sum later JOIN branch_emission_sum earlier USING (customer_id, branch_factory, metric)
    WHERE later.hour_start = earlier.hour_start + INTERVAL 24 HOUR GROUP BY 1, 2, 3, 4
)

-- uses: limit_exceedances, emissions
SELECT customer_id, device_no, metric, min(hour_start) AS episode_start,
       max(hour_start) + INTERVAL 1 HOUR AS episode_end, count(*)::INT AS n_hours, max(mean_value) AS peak_mean,
       first(hour_start ORDER BY mean_value DESC, hour_start) AS peak_hour, sum(emission)::DOUBLE AS emission
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY customer_id, device_no, metric ORDER BY hour_start))
                  AS episode
    FROM emissions SEMI JOIN limit_exceedances USING (hour_start, customer_id, device_no, metric)
) GROUP BY customer_id, device_no, metric, episode

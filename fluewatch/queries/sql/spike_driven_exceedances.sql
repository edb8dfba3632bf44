-- uses: limit_exceedances, reading_spikes
WITH calm AS (
    SELECT date_trunc('hour', ts) AS hour_start, customer_id, device_no, metric, count(*) AS n_calm,
           sum(value)::VARCHAR::DOUBLE / count(*) AS mean_without_spikes
    FROM valid ANTI JOIN reading_spikes USING (signal_no, ts, value) JOIN sensors USING (signal_no)
    WHERE ts < date_trunc('hour', ts) + INTERVAL 3599 SECOND GROUP BY ALL
)
SELECT hour_start, customer_id, device_no, metric, limit_value, mean_value, n_valid - coalesce(n_calm, 0) AS n_spikes,
       mean_without_spikes
FROM limit_exceedances LEFT JOIN calm USING (hour_start, customer_id, device_no, metric)
WHERE coalesce(mean_without_spikes <= limit_value, true)

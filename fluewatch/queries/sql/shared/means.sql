-- uses: counted, sensors = signal_catalog
SELECT run_id, hour_start, customer_id, device_no, metric, count(*) AS n_rows, count(value) AS n_valid,
       sum(value)::VARCHAR::DOUBLE / nullif(count(value), 0) AS mean_value
FROM counted JOIN sensors USING (signal_no) GROUP BY ALL

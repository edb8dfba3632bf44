-- uses: counted
SELECT signal_no, hour_start, count(*) AS n_rows, count(value) AS n_valid, sum(value) AS value_sum,
       min(value) AS min_value, max(value) AS max_value, max(stored_at)::DATE AS last_batch
FROM counted WHERE signal_no IS NOT NULL GROUP BY ALL

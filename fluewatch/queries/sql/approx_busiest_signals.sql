-- uses: feed
SELECT date_trunc('hour', stored_at) AS hour_start, signal_no, count(*) AS n_estimate,
       (sum(count(*)) OVER (PARTITION BY date_trunc('hour', stored_at)))::BIGINT AS n_hour
FROM feed WHERE signal_no IS NOT NULL GROUP BY 1, 2 QUALIFY 50 * n_estimate >= n_hour

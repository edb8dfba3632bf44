-- uses: requests, runs
SELECT requested_at::DATE AS day, customer_id, count(*) AS n_answered, count(*) FILTER (behind > 0) AS n_stale,
       max(behind) AS max_hours_behind
FROM (
    SELECT *, date_diff('hour', (SELECT max(fired_at) FROM runs WHERE fired_at <= requested_at), requested_at) AS behind
    FROM requests WHERE report IS NOT NULL AND customer_id >= 0
) WHERE behind IS NOT NULL GROUP BY 1, 2

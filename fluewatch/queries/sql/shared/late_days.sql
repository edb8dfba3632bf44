-- The publication, and then each day on which late readings arrived.
-- uses: all_counted = counted
SELECT 0 AS run_id, NULL::DATE AS batch_day
UNION ALL
SELECT row_number() OVER (ORDER BY day), day
FROM (SELECT DISTINCT stored_at::DATE AS day FROM all_counted WHERE stored_at >= hour_start + INTERVAL 1 HOUR)

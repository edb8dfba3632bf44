-- Each hour, from the one before the first firing's, with the first firing at or after its end.
-- uses: runs
SELECT h.hour_start, min(fired_at) AS published_at
FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM runs) h
JOIN runs ON fired_at >= h.hour_start + INTERVAL 1 HOUR GROUP BY 1

-- uses: flows
WITH concentrations AS (
    SELECT hour_start, device_no, metric, sum(value)::VARCHAR::DOUBLE / count(*) AS concentration
    FROM counted JOIN sensors USING (signal_no) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT hour_start::DATE AS day, device_no, metric, count(*) AS running_hours,
       count(*) - count(concentration) AS unmonitored_hours,
       avg(concentration) * sum(flow) FILTER (concentration IS NULL) / 1000 AS unreported_emission
FROM flows
JOIN (SELECT DISTINCT device_no, metric FROM sensors WHERE metric <> 'gasflow') USING (device_no)
LEFT JOIN concentrations USING (hour_start, device_no, metric)
WHERE flow > 1000 GROUP BY 1, 2, 3 HAVING unmonitored_hours > 0

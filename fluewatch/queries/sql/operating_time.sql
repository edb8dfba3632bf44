-- uses: flows
SELECT device_no, hour_start::DATE AS day, (count(*) FILTER (flow > 1000))::INT AS running_hours,
       (count(*) FILTER (flow <= 1000))::INT AS stopped_hours, (24 - count(*))::INT AS unknown_hours,
       (count(*) FILTER (flow > 1000 AND earlier <= 1000))::INT AS n_starts,
       (count(*) FILTER (flow <= 1000 AND earlier > 1000))::INT AS n_stops
FROM (SELECT *, lag(flow) OVER (PARTITION BY device_no ORDER BY hour_start) AS earlier FROM flows) GROUP BY 1, 2

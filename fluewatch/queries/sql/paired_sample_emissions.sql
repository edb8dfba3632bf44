-- uses: tag_readings
WITH usable AS (
    SELECT * FROM tag_readings WHERE device_no IS NOT NULL AND value IS NOT NULL
), flow_samples AS (
    SELECT device_no, ts, max(value) AS flow FROM usable WHERE metric = 'gasflow' GROUP BY ALL
), pairs AS (
    SELECT c.*, CASE WHEN f.ts >= c.ts - INTERVAL 1 HOUR THEN c.value::DOUBLE * f.flow::DOUBLE / 1000 END AS emission
    FROM (FROM usable WHERE metric <> 'gasflow') c
    ASOF LEFT JOIN flow_samples f ON f.device_no = c.device_no AND f.ts <= c.ts
)
SELECT date_trunc('hour', ts) AS hour_start, customer_id, device_no, metric, count(*) AS n_samples,
       count(emission) AS n_paired, avg(emission) AS paired_emission
FROM pairs GROUP BY ALL

-- uses: counted, signal_catalog
WITH judged AS (
    SELECT *, stored_at >= hour_start + to_seconds(3600 + grace_seconds) AS is_late
    FROM (SELECT *, unnest([0, 60, 300, 900, 3600, 21600, 86400]) AS grace_seconds FROM counted)
    JOIN (SELECT DISTINCT signal_no, customer_id, device_no FROM signal_catalog) USING (signal_no)
)
SELECT customer_id, grace_seconds, count(*) AS n_readings, count(*) FILTER (is_late) AS n_late_readings,
       count(DISTINCT (device_no, hour_start)) AS n_device_hours,
       count(DISTINCT (device_no, hour_start)) FILTER (is_late) AS n_late_device_hours
FROM judged GROUP BY 1, 2

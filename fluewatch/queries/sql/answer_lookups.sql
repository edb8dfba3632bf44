-- uses: scheduled_run_reports, requests
WITH asked AS (
    SELECT *, (SELECT first(run_id ORDER BY fired_at DESC, run_id DESC)
               FROM runs WHERE fired_at <= requested_at) AS current_run
    FROM requests
), judged AS (
    SELECT *, CASE WHEN report IS NULL OR customer_id IS NULL OR customer_id < 0 THEN 'bad_request'
                   WHEN current_run IS NULL THEN 'not_ready' ELSE 'ok' END AS status
    FROM asked
)
SELECT request_id, status, b.run_id, b.hour_start, CASE WHEN status = 'ok' THEN count(r.report) END AS n_records,
       sum(so2_emission::DECIMAL(38, 4))::DOUBLE AS so2_emission,
       sum(nox_emission::DECIMAL(38, 4))::DOUBLE AS nox_emission,
       sum(tdc_emission::DECIMAL(38, 4))::DOUBLE AS tdc_emission
FROM judged j
LEFT JOIN runs b ON b.run_id = CASE WHEN status = 'ok' THEN current_run END
LEFT JOIN scheduled_run_reports r ON r.run_id = b.run_id AND r.report = j.report AND r.customer_id = j.customer_id
GROUP BY 1, 2, 3, 4

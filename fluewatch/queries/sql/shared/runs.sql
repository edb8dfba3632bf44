SELECT run_id, fired_at, date_trunc('hour', fired_at) - INTERVAL 1 HOUR AS hour_start,
       date_trunc('hour', fired_at) - INTERVAL 1 SECOND AS scan_stop
FROM (SELECT run_id, make_timestamp(epoch_us(fired_at)) AS fired_at FROM job_runs)

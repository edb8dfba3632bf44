-- uses: ingest_raw_cells, signal_catalog
WITH stored AS (
    SELECT unhex(row_key_hex) AS row_key, signal_no, ts FROM ingest_raw_cells WHERE status <> 'bad_key'
), scans AS (
    SELECT signal_no, hour_start,
           encode(signal_no || printf('%010d', epoch(hour_start)::BIGINT)) AS first_key,
           encode(signal_no || printf('%010d', epoch(hour_start)::BIGINT + 3599)) AS stop_key
    FROM (SELECT signal_no, unnest((SELECT list(DISTINCT date_trunc('hour', ts)) FROM stored)) AS hour_start
          FROM (SELECT DISTINCT signal_no FROM signal_catalog))
)
SELECT s.signal_no, hour_start, r.signal_no AS foreign_signal_no, count(*) AS n_rows
FROM scans s JOIN stored r ON r.row_key >= first_key AND r.row_key < stop_key
WHERE r.signal_no <> s.signal_no GROUP BY ALL

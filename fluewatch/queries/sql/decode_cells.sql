-- uses: ingest_raw_cells
SELECT signal_no, ts, val FROM ingest_raw_cells WHERE status <> 'bad_key'

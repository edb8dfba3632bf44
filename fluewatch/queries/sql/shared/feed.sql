-- The live feed, with each reading's number.
SELECT signal_no, make_timestamp(epoch_us(ts)) AS ts, val, make_timestamp(epoch_us(stored_at)) AS stored_at,
       CASE WHEN regexp_full_match(val, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(val) AS DECIMAL(24, 6)) END AS value
FROM readings

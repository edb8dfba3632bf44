SELECT hex(row_key) AS row_key_hex,
       CASE WHEN good THEN left(text, length(text) - 10) END AS signal_no,
       CASE WHEN good THEN make_timestamp(TRY_CAST(right(text, 10) AS BIGINT) * 1000000) END AS ts,
       CASE WHEN good THEN TRY(decode(cell)) END AS val,
       CASE WHEN NOT good THEN 'bad_key' WHEN cell IS NULL THEN 'no_cell' WHEN val IS NULL THEN 'bad_cell' ELSE 'ok' END
           AS status
FROM (
    SELECT row_key, TRY(decode(row_key)) AS text, cells['f1:val'] AS cell,
           coalesce(regexp_full_match(text, '(?s).+[0-9]{10}'), false) AS good
    FROM exceed
)

SELECT hex(row_key) AS row_key_hex,
       CASE WHEN status = 'ok' THEN text[: if(in_seconds, -11, -14)] END AS signal_no,
       CASE WHEN status = 'ok' THEN make_timestamp(
           if(in_seconds, TRY_CAST(right(text, 10) AS BIGINT) * 1000, TRY_CAST(right(text, 13) AS BIGINT)) * 1000
       ) END AS ts,
       CASE WHEN status = 'ok' THEN TRY(decode(cell)) END AS val, status
FROM (
    SELECT *, CASE WHEN NOT coalesce(regexp_full_match(text, '(?s).+[0-9]{10}'), false) THEN 'bad_key'
                   WHEN in_seconds AND in_millis THEN 'ambiguous'
                   WHEN in_seconds OR in_millis THEN 'ok' ELSE 'unknown_signal' END AS status
    FROM (
        SELECT *,
               regexp_full_match(text, '(?s).+[0-9]{10}') AND text[:-11] IN (SELECT signal_no FROM t_signal) AS in_seconds,
               regexp_full_match(text, '(?s).+[0-9]{13}') AND text[:-14] IN (SELECT signal_no FROM t_signal) AS in_millis
        FROM (SELECT row_key, TRY(decode(row_key)) AS text, cells['f1:val'] AS cell FROM exceed)
    )
)

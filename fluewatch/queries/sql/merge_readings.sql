-- uses: decode_cells, feed_seconds
SELECT signal_no, ts, CASE WHEN f.ts IS NULL THEN s.val ELSE f.val END AS val,
       CASE WHEN f.ts IS NULL THEN 'kept' WHEN s.ts IS NULL THEN 'inserted'
            WHEN s.val IS NOT DISTINCT FROM f.val THEN 'unchanged' ELSE 'updated' END AS action
FROM decode_cells s FULL JOIN feed_seconds f USING (signal_no, ts)

-- uses: decode_cells, feed
SELECT 'store' AS source, signal_no, ts, val, NULL::TIMESTAMP AS stored_at FROM decode_cells
UNION ALL
SELECT 'feed', signal_no, ts, val, stored_at FROM feed

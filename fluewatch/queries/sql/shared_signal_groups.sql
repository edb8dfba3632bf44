-- uses: links
WITH RECURSIVE reachable(device_no, other) AS (
    SELECT device_no, device_no FROM links
    UNION
    SELECT r.device_no, b.device_no
    FROM reachable r JOIN links a ON a.device_no = r.other JOIN links b USING (signal_no)
), members AS (
    SELECT device_no, min(other) AS group_id, count(*) AS n_devices FROM reachable GROUP BY 1
), shared_signals AS (
    SELECT group_id, signal_no FROM links JOIN members USING (device_no) GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT *, (SELECT count(*) FROM shared_signals s WHERE s.group_id = m.group_id) AS n_shared_signals FROM members m

-- uses: device_register, edits
WITH steps AS (
    SELECT device_no, device_name, branch_factory, customer_id, type_id, NULL::TIMESTAMP AS valid_from, 'upsert' AS op
    FROM device_register
    UNION ALL
    SELECT device_no, device_name, branch_factory, customer_id, type_id, changed_at, op FROM edits
    QUALIFY row_number() OVER (PARTITION BY device_no, changed_at ORDER BY change_id DESC) = 1
), effective AS (
    SELECT * FROM steps
    WINDOW w AS (PARTITION BY device_no ORDER BY valid_from NULLS FIRST)
    QUALIFY op IS DISTINCT FROM lag(op) OVER w
         OR device_name IS DISTINCT FROM lag(device_name) OVER w
         OR branch_factory IS DISTINCT FROM lag(branch_factory) OVER w
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
         OR type_id IS DISTINCT FROM lag(type_id) OVER w
)
SELECT * EXCLUDE (op), lead(valid_from) OVER (PARTITION BY device_no ORDER BY valid_from NULLS FIRST) AS valid_to
FROM effective QUALIFY op = 'upsert'

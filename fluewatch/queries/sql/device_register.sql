SELECT *, type_id IS NOT DISTINCT FROM 1539730750575002 AS is_stack
FROM (SELECT DISTINCT * FROM t_device WHERE device_no IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY device_no) = 1

SELECT 't_signal' AS table_name,
       unnest(['signal_no', 'signal_name', 'customer_id', 'signal_type', 'category_id']) AS column_name,
       count(*) AS n_rows,
       count(*) - unnest([count(signal_no), count(signal_name), count(customer_id), count(signal_type),
                          count(category_id)]) AS n_null,
       unnest([count(DISTINCT signal_no), count(DISTINCT signal_name), count(DISTINCT customer_id),
               count(DISTINCT signal_type), count(DISTINCT category_id)]) AS n_distinct
FROM t_signal
UNION ALL
SELECT 't_device_signal', unnest(['signal_no', 'device_no']), count(*),
       count(*) - unnest([count(signal_no), count(device_no)]),
       unnest([count(DISTINCT signal_no), count(DISTINCT device_no)])
FROM t_device_signal
UNION ALL
SELECT 't_device', unnest(['device_no', 'device_name', 'branch_factory', 'customer_id', 'type_id']), count(*),
       count(*) - unnest([count(device_no), count(device_name), count(branch_factory), count(customer_id),
                          count(type_id)]),
       unnest([count(DISTINCT device_no), count(DISTINCT device_name), count(DISTINCT branch_factory),
               count(DISTINCT customer_id), count(DISTINCT type_id)])
FROM t_device

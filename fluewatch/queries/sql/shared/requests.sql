SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at, customer_id,
       CASE route WHEN 'bydevice' THEN 'device' WHEN 'bysubfactory' THEN 'branch' WHEN 'byfactory' THEN 'factory' END
           AS report
FROM lookup_requests

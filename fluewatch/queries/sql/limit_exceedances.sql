-- uses: series
SELECT hour_start, customer_id, device_no, metric, n_valid, mean_value, min(l.limit_value) AS limit_value
FROM series JOIN emission_limits l USING (device_no)
WHERE category_id = CASE metric WHEN 'so2' THEN 17 WHEN 'nox' THEN 18 WHEN 'tdc' THEN 19 END
  AND NOT isnan(l.limit_value)
  AND coalesce(epoch_us(valid_from) <= epoch_us(hour_start), true)
  AND coalesce(epoch_us(valid_to) > epoch_us(hour_start), true)
GROUP BY ALL HAVING mean_value > min(l.limit_value)

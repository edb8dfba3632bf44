-- uses: emissions_by_device
SELECT * EXCLUDE (customer_id) FROM emissions_by_device

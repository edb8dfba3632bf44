-- uses: emissions_by_factory
SELECT * FROM emissions_by_factory

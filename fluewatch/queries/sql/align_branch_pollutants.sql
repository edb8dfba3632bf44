-- uses: emissions_by_branch
SELECT * FROM emissions_by_branch

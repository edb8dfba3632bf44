-- uses: signal_catalog
SELECT * FROM signal_catalog WHERE metric = 'gasflow'

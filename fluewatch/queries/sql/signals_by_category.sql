SELECT *, CASE category_id WHEN 17 THEN 'so2' WHEN 18 THEN 'nox' WHEN 19 THEN 'tdc' ELSE 'gasflow' END AS metric
FROM t_signal WHERE category_id IN (17, 18, 19, 113)

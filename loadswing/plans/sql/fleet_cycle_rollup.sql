SELECT
    CASE grouping(unit, site_id, unit_model)
        WHEN 3 THEN 'unit' WHEN 5 THEN 'site' WHEN 6 THEN 'model' ELSE 'fleet'
    END AS rollup_level,
    unit, site_id, unit_model, count(*) AS runs, sum(COLUMNS('qty_'))::BIGINT
FROM {cycle_summary} LEFT JOIN plant_units USING (unit)
GROUP BY GROUPING SETS ((unit), (site_id), (unit_model), ())
HAVING runs > 0

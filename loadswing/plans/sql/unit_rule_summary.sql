WITH own_rule AS (SELECT * FROM {rule_sweep} SEMI JOIN plant_units USING (unit, rule_id))
SELECT unit, run_number, rule_id, COLUMNS('qty_') FROM own_rule
UNION ALL BY NAME
SELECT * FROM {cycle_summary} ANTI JOIN own_rule USING (unit)

WITH logged AS (SELECT unit, run_number FROM load_readings)
SELECT logged_unit, resolved_unit, match_kind, count(*) AS readings,
    count(DISTINCT logged.run_number) AS runs,
    count(DISTINCT genuine.run_number) FILTER (match_kind = 'repaired') AS phantom_runs
FROM {matched_names} AS matches
JOIN logged ON logged.unit = logged_unit
LEFT JOIN (SELECT DISTINCT unit, run_number FROM logged) AS genuine
    ON genuine.unit = resolved_unit AND genuine.run_number = logged.run_number
GROUP BY logged_unit, resolved_unit, match_kind

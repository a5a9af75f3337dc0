WITH units AS (
    SELECT unit, cycle_allowance, (
        SELECT max(local_time) FROM unit_log
        WHERE unit_log.unit = plant_units.unit AND lower(trim(entry_kind, ' ')) = 'overhaul'
    ) AS last_overhaul
    FROM plant_units
)
SELECT units.unit, last_overhaul, count(*) FILTER (place = 1) AS starts,
    (starts + coalesce(sum(cycle_type::DECIMAL(3, 2)), 0))::DECIMAL(18, 2) AS equivalent_cycles,
    equivalent_cycles >= cycle_allowance AS due
FROM units
LEFT JOIN {graded_readings} AS events
    ON events.unit = units.unit AND local_time > coalesce(last_overhaul, '-infinity')
GROUP BY units.unit, last_overhaul, cycle_allowance

-- Matches the names of a table `logged` (unit) to the register.
WITH fits AS (
    SELECT names.unit AS logged_unit, count(registered.unit) AS fitting,
        count(*) FILTER (registered.unit = names.unit) AS equal, min(registered.unit) AS candidate
    FROM (SELECT DISTINCT unit FROM logged WHERE unit IS NOT NULL) AS names
    LEFT JOIN plant_units AS registered
        ON lower(trim(names.unit, ' ')) = lower(trim(registered.unit, ' '))
    GROUP BY names.unit
)
SELECT logged_unit, CASE WHEN fitting = 1 THEN candidate ELSE logged_unit END AS resolved_unit,
    CASE WHEN equal > 0 THEN 'exact' WHEN fitting = 1 THEN 'repaired'
        WHEN fitting > 1 THEN 'ambiguous' ELSE 'unknown' END AS match_kind
FROM fits

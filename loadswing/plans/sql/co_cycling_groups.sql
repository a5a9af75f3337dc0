WITH RECURSIVE linked AS (
    SELECT DISTINCT unit, other_unit FROM {drop_companions} WHERE other_unit IS NOT NULL
), reached AS (
    SELECT unit, unit AS member FROM plant_units
    UNION
    SELECT reached.unit, other_unit FROM reached JOIN linked ON linked.unit = member
)
SELECT unit, min(member) AS group_unit, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.unit = reached.unit) AS links
FROM reached
GROUP BY unit

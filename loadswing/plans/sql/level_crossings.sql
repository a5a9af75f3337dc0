WITH levels AS (
    SELECT unit, tenth, rated_mw * tenth / 10 AS level_mw
    FROM (SELECT *, unnest(range(1, 11))::INT AS tenth FROM plant_units)
    WHERE isfinite(rated_mw) AND rated_mw > 0
)
SELECT unit, tenth, level_mw,
    count(*) FILTER (previous_mw < level_mw AND mwsel >= level_mw) AS up_crossings,
    count(*) FILTER (previous_mw >= level_mw AND mwsel < level_mw) AS down_crossings
FROM {clean_intervals} JOIN levels USING (unit)
GROUP BY ALL

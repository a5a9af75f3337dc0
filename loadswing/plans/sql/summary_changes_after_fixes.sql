WITH signal AS (
    SELECT *, dense_rank() OVER (ORDER BY unit, run_number, fixed) AS series, local_time AS place
    FROM (
        SELECT *, false AS fixed FROM {clean_readings}
        UNION ALL BY NAME
        SELECT *, true AS fixed FROM {merge_reading_fixes}
    )
)
SELECT unit, run_number, cycle_type,
    count(*) FILTER (NOT fixed) AS count_before, count(*) FILTER (fixed) AS count_after
FROM {graded_signal}
WHERE cycle_type IS NOT NULL
GROUP BY ALL
HAVING count_before <> count_after

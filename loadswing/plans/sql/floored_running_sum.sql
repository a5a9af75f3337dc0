WITH totals AS (
    SELECT *, sum(coalesce(step_kw, 0)) OVER in_run AS total, row_number() OVER in_run AS place
    FROM (SELECT DISTINCT * FROM load_steps WHERE unit IS NOT NULL AND run_number IS NOT NULL)
    WINDOW in_run AS (PARTITION BY unit, run_number ORDER BY local_time, step_id)
), levels AS (
    SELECT *,
        (total - least(0, min(total) OVER (PARTITION BY unit, run_number ORDER BY place)))::BIGINT
            AS level_kw
    FROM totals
)
SELECT step_id, unit, run_number, local_time, level_kw,
    lag(level_kw, 1, 0) OVER (PARTITION BY unit, run_number ORDER BY place)
        + coalesce(step_kw, 0) < 0 AS floored
FROM levels

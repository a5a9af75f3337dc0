WITH grid AS (
    SELECT unit, run_number, epoch_us(grid_time) // 60000000 AS at_minute, mwsel
    FROM {resample_minute_grid}
), changes AS (
    SELECT unit, run_number, at_minute, mwsel - lag(mwsel) OVER in_run AS change
    FROM grid
    WINDOW in_run AS (PARTITION BY unit, run_number ORDER BY at_minute)
    QUALIFY at_minute - lag(at_minute) OVER in_run = 1
)
SELECT a.unit, CAST(b.at_minute - a.at_minute AS INTEGER) AS lag_minutes, count(*) AS pairs,
    CASE WHEN least(sum(a.change * a.change), sum(b.change * b.change)) >= 1e-9
        THEN sum(a.change * b.change) / sqrt(sum(a.change * a.change) * sum(b.change * b.change))
    END AS correlation
FROM changes AS a JOIN changes AS b
    ON a.unit = b.unit AND a.run_number = b.run_number
    AND b.at_minute BETWEEN a.at_minute + 1 AND a.at_minute + 60
GROUP BY 1, 2

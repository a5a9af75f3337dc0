WITH orders AS (
    SELECT step_id, unit, run_number, local_time AS issued, level_kw / 1000 AS target_mw,
        sign(change) AS way,
        lead(local_time) OVER (PARTITION BY unit, run_number ORDER BY local_time, step_id) AS ended
    FROM (
        SELECT *, level_kw - lag(level_kw, 1, 0)
            OVER (PARTITION BY unit, run_number ORDER BY local_time, step_id) AS change
        FROM {floored_running_sum}
    )
    WHERE local_time IS NOT NULL AND change <> 0
), responses AS (
    SELECT orders.*, mwsel, (epoch_us(local_time) - epoch_us(issued)) / 1e6 AS elapsed,
        abs(mwsel - target_mw) <= 2 + 1e-9 AS on_target,
        max(elapsed) FILTER (NOT on_target) OVER (PARTITION BY step_id) AS last_off
    FROM orders
    LEFT JOIN {clean_readings} AS reading
        ON reading.unit = orders.unit AND reading.run_number = orders.run_number
        AND local_time >= issued AND local_time < coalesce(ended, 'infinity')
)
SELECT step_id, unit, run_number, if(way > 0, 'up', 'down') AS direction, target_mw,
    count(mwsel) AS readings,
    min(elapsed) FILTER (on_target) AS reach_seconds,
    min(elapsed) FILTER (elapsed > coalesce(last_off, -1)) AS settle_seconds,
    max(greatest(way * (mwsel - target_mw), 0)) FILTER (mwsel IS NOT NULL) AS overshoot_mw
FROM responses
GROUP BY ALL

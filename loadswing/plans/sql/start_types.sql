SELECT unit, run_number, start_time,
    (epoch_us(start_time) - epoch_us(max(end_time) OVER earlier)) / 3600e6 AS idle_hours,
    CASE
        WHEN idle_hours IS NULL THEN 'unknown'
        WHEN idle_hours < 0 THEN 'overlap'
        WHEN idle_hours < 8 THEN 'hot'
        WHEN idle_hours < 48 THEN 'warm'
        ELSE 'cold'
    END AS start_type
FROM {run_spans}
WINDOW earlier AS (
    PARTITION BY unit ORDER BY start_time, run_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)

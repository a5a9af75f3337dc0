WITH signal AS (
    SELECT user_id AS series, CASE WHEN isfinite(value) THEN value END AS mwsel,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, mwsel) AS place
    FROM events
    WHERE user_id IS NOT NULL
), grades AS (SELECT series AS user_id, cycle_type FROM {graded_signal})
SELECT user_id, readings, COLUMNS('qty_') FROM {counted_grades}

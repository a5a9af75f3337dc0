WITH events AS {graded_readings}
SELECT reading_id, unit, run_number, local_time,
    row_number() OVER in_run AS point_no,
    CASE WHEN max_mwsel IS NOT NULL THEN 'peak' ELSE 'trough' END AS point_kind,
    coalesce(max_mwsel, min_mwsel) AS level_mw,
    level_mw - lag(level_mw) OVER in_run AS swing_mw,
    [one.id FOR one IN frame IF one.mwsel = coalesce(max_mwsel, min_mwsel)][-1] AS source_reading_id
FROM (
    SELECT *,
        list(struct_pack(id := reading_id, mwsel))
            OVER (PARTITION BY series ORDER BY place ROWS 5 PRECEDING) AS frame
    FROM events
)
WHERE coalesce(max_mwsel, min_mwsel) IS NOT NULL
WINDOW in_run AS (PARTITION BY series ORDER BY place)

WITH spans AS (SELECT * FROM {clean_intervals} WHERE micros IS NOT NULL),
medians AS (
    SELECT unit, run_number, list_sort(list(micros))[(count(*) + 1) // 2] AS usual
    FROM spans
    GROUP BY ALL
)
SELECT unit, run_number, previous_time AS gap_start, local_time AS gap_end,
    micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds, mwsel - previous_mw AS load_change_mw
FROM spans JOIN medians USING (unit, run_number)
WHERE micros > 3 * usual

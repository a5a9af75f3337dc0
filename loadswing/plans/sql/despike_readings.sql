SELECT reading_id, unit, run_number, local_time, mwsel,
    len(near) = 7 AND abs(mwsel - middle) > greatest(
        5, 4.5 * list_sort([abs(one - middle) FOR one IN near])[4]
    ) AS is_spike,
    CASE WHEN is_spike THEN middle ELSE mwsel END AS despiked_mw
FROM (
    SELECT *, list(mwsel) OVER around AS near, list_sort(near)[4] AS middle
    FROM {clean_readings}
    WINDOW around AS (
        PARTITION BY unit, run_number ORDER BY local_time ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
)

-- Grades a table `ruled` (series, place, mwsel, frame_rows, rise_z, fall_z, min_peak).
WITH frames AS (
    SELECT *,
        avg(mwsel) OVER frame AS rolling5_avg,
        min(mwsel) OVER frame AS rolling5_min,
        max(mwsel) OVER frame AS rolling5_max,
        stddev_samp(mwsel) OVER frame * sign(rolling5_max - rolling5_min) AS rolling5_std
    FROM ruled
    WINDOW frame AS (PARTITION BY series ORDER BY place ROWS frame_rows - 1 PRECEDING)
)
SELECT * FROM {graded_frames}

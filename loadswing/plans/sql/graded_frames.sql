-- Grades a table `frames` (series, place, mwsel, frame statistics, rise_z, fall_z, min_peak).
WITH scored AS (
    SELECT *,
        CASE WHEN rolling5_std = 0 THEN 0 ELSE (mwsel - rolling5_avg) / rolling5_std END AS zscore5,
        CASE WHEN zscore5 > rise_z THEN 1 WHEN zscore5 < fall_z THEN -1 ELSE 0 END::BIGINT
            AS zscore_norm
    FROM frames
), marked AS (
    SELECT *,
        lead(zscore_norm) OVER (PARTITION BY series ORDER BY place) AS next_state,
        CASE WHEN zscore_norm = 1 AND next_state IS DISTINCT FROM 1 THEN rolling5_max END
            AS max_mwsel,
        CASE WHEN zscore_norm = -1 AND next_state IS DISTINCT FROM -1 THEN rolling5_min END
            AS min_mwsel
    FROM scored
), grouped AS (
    SELECT *,
        count(max_mwsel) OVER so_far AS cycle_group,
        last_value(max_mwsel IGNORE NULLS) OVER so_far AS max_group,
        lead(max_mwsel) OVER so_far IS NOT NULL AS cycle_end
    FROM marked
    WINDOW so_far AS (PARTITION BY series ORDER BY place)
)
SELECT *,
    CASE WHEN cycle_end AND max_group > min_peak AND max_group <> 0
        THEN (max_group - min_mwsel) / max_group
    END AS partial_drop,
    CASE
        WHEN partial_drop = 1 AND mwsel = 0 THEN 1
        WHEN partial_drop > 0.75e0 THEN 0.75e0
        WHEN partial_drop > 0.5e0 THEN 0.5e0
        WHEN partial_drop > 0.1e0 THEN 0.1e0
        WHEN partial_drop IS NOT NULL THEN 0
    END AS cycle_type
FROM grouped

WITH winners AS (
    SELECT * FROM reading_fixes
    WHERE unit IS NOT NULL AND run_number IS NOT NULL AND local_time IS NOT NULL
        AND (fix_kind = 'delete' OR fix_kind = 'upsert' AND isfinite(mwsel))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY unit, run_number, local_time ORDER BY issued_at DESC NULLS LAST, fix_id DESC
    )
)
SELECT unit, run_number, local_time, coalesce(winners.mwsel, clean.mwsel) AS mwsel, fix_id
FROM {clean_readings} AS clean FULL JOIN winners USING (unit, run_number, local_time)
WHERE fix_kind IS DISTINCT FROM 'delete'

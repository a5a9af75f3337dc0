WITH steps AS (
    SELECT *, lead(local_time) OVER in_run AS next_time, lead(mwsel) OVER in_run AS next_mw
    FROM {clean_readings}
    WINDOW in_run AS (PARTITION BY unit, run_number ORDER BY local_time)
), stops AS (
    SELECT unit, run_number, CASE WHEN mwsel > 0 THEN mwsel END AS stop_from_mw,
        CASE WHEN mwsel > 0 THEN next_time END AS stop_time,
        CASE WHEN mwsel <= 0 THEN 'never_loaded' WHEN next_time IS NULL THEN 'still_loaded'
            WHEN NOT coalesce(isfinite(ramp_limit) AND ramp_limit > 0, false) THEN 'no_limit'
            WHEN (mwsel - next_mw) / ((epoch_us(next_time) - epoch_us(local_time)) / 60e6)
                > ramp_limit + 1e-6 THEN 'sudden'
            ELSE 'gradual' END AS kind
    FROM steps LEFT JOIN plant_units USING (unit)
    QUALIFY row_number() OVER (
        PARTITION BY unit, run_number ORDER BY mwsel > 0 DESC, local_time DESC
    ) = 1
), trips AS (
    SELECT unit, run_number, count(DISTINCT entry_id) AS entries
    FROM unit_log
    WHERE unit IS NOT NULL AND run_number IS NOT NULL AND lower(trim(entry_kind, ' ')) = 'trip'
    GROUP BY unit, run_number
)
SELECT unit, run_number, coalesce(entries, 0) AS logged_trips, stop_from_mw, stop_time,
    coalesce(kind, 'no_readings') AS stop_kind,
    CASE WHEN kind = 'sudden' AND entries > 0 THEN 'confirmed' WHEN kind = 'sudden' THEN 'unlogged'
        WHEN entries > 0 THEN 'unconfirmed' END AS finding
FROM stops FULL JOIN trips USING (unit, run_number)

WITH logged AS (
    SELECT unit, run_number, local_time, mwsel, reading_id, true AS live FROM load_readings
    UNION ALL
    SELECT unit, run_number, local_time, mwsel, reading_id, false FROM {exported_readings}
), kept AS (
    SELECT resolved_unit AS unit, run_number, local_time, mwsel, live
    FROM logged JOIN {matched_names} AS matches ON logged.unit = logged_unit
    WHERE run_number IS NOT NULL AND local_time IS NOT NULL AND isfinite(mwsel)
    QUALIFY row_number() OVER (
        PARTITION BY resolved_unit, run_number, local_time ORDER BY live DESC, reading_id DESC
    ) = 1
), signal AS (
    SELECT *, dense_rank() OVER (ORDER BY unit, run_number) AS series, local_time AS place FROM kept
)
SELECT unit, count(*) FILTER (NOT live) AS archive_readings,
    count(*) FILTER (live) AS live_readings,
    min(local_time) AS first_time, max(local_time) AS last_time,
    count(DISTINCT run_number) AS runs,
    count(DISTINCT run_number) + count(*) FILTER (cycle_type = 1) AS qty_full_cycles,
    count(*) FILTER (cycle_type = 0.75e0) AS qty_partial_cycles_75,
    count(*) FILTER (cycle_type = 0.5e0) AS qty_partial_cycles_50,
    count(*) FILTER (cycle_type = 0.1e0) AS qty_partial_cycles_10,
    count(*) FILTER (cycle_type = 0) AS qty_partial_cycles_0
FROM {graded_signal}
GROUP BY unit

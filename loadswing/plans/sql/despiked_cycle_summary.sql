WITH signal AS (
    SELECT * REPLACE (despiked_mw AS mwsel),
        dense_rank() OVER (ORDER BY unit, run_number) AS series, local_time AS place
    FROM {despike_readings}
), grades AS (SELECT unit, run_number, cycle_type FROM {graded_signal})
SELECT * EXCLUDE (readings)
FROM {counted_grades}
JOIN (SELECT unit, run_number, count(*) FILTER (is_spike) AS spikes FROM signal GROUP BY ALL)
    USING (unit, run_number)
JOIN (
    SELECT unit, run_number, count(*) FILTER (cycle_type > 0) AS cycles_despiked
    FROM grades GROUP BY ALL
) USING (unit, run_number)
JOIN (
    SELECT unit, run_number, count(*) FILTER (cycle_type > 0) AS cycles_raw
    FROM {graded_readings} GROUP BY ALL
) USING (unit, run_number)

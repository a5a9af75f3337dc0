SELECT unit, run_number, count(*) AS compared,
    avg(abs(mwsel - setpoint)) AS mean_error_mw, max(abs(mwsel - setpoint)) AS worst_error_mw
FROM {clean_readings}
ASOF JOIN (
    SELECT unit, run_number, local_time, arg_max(level_kw, step_id) / 1000 AS setpoint
    FROM {floored_running_sum}
    GROUP BY ALL
) USING (unit, run_number, local_time)
GROUP BY ALL

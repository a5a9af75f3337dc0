SELECT reading_id, local_time::DATE AS event_day, unit, run_number, running_std, zscore_norm,
    next_state, cycle_group, max_group, partial_drop, cycle_type
FROM {annotated_readings}
WHERE event_day BETWEEN DATE '2025-03-17' AND DATE '2025-03-19'

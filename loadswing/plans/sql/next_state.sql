SELECT reading_id, unit, run_number, local_time, mwsel, zscore_norm, next_state
FROM {annotated_readings}

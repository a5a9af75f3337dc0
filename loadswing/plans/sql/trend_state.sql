SELECT reading_id, unit, run_number, local_time, mwsel, zscore_norm
FROM {annotated_readings}

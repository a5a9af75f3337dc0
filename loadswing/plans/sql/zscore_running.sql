SELECT reading_id, unit, run_number, local_time, mwsel, zscore
FROM {annotated_readings}

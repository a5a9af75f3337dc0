SELECT reading_id, unit, run_number, local_time, mwsel, zscore5
FROM {annotated_readings}

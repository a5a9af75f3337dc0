SELECT reading_id, unit, run_number, local_time, mwsel, running_std
FROM {annotated_readings}

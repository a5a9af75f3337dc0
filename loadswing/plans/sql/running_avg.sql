SELECT reading_id, unit, run_number, local_time, mwsel, running_avg
FROM {annotated_readings}

SELECT reading_id, unit, run_number, local_time, mwsel, partial_drop
FROM {annotated_readings}

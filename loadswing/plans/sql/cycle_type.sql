SELECT reading_id, unit, run_number, local_time, mwsel, partial_drop, cycle_type
FROM {annotated_readings}

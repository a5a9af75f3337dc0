SELECT reading_id, unit, run_number, local_time, mwsel, cycle_end
FROM {annotated_readings}

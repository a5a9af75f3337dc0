SELECT file_id, line_no, local_time, unit, run_number, mwsel
FROM {parsed_lines}
WHERE reason IS NULL

SELECT file_id, line_no, reason, raw_line FROM {parsed_lines} WHERE reason IS NOT NULL

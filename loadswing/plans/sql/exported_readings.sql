-- The accepted lines in the form of load_readings, numbered in the order of files and lines.
SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS reading_id FROM {csv_ingest}

SELECT first_file_id, file_name, deliveries,
    count(line_no) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
    min(local_time) FILTER (reason IS NULL) AS first_time,
    max(local_time) FILTER (reason IS NULL) AS last_time
FROM (
    SELECT min(file_id) AS first_file_id, file_name, count(*) AS deliveries
    FROM csv_exports
    GROUP BY file_name, coalesce(csv_text, '')
)
LEFT JOIN {parsed_lines} ON file_id = first_file_id
GROUP BY ALL

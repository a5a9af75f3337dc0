-- Every non-empty line after a header in csv_exports, with its values or the reason it has none.
WITH lines AS (
    SELECT file_id, unnest(texts) AS raw_line, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r?\n') AS texts
        FROM csv_exports
    )
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || raw_line, ',("([^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM lines
), headers AS (
    SELECT file_id, [lower(name) FOR name IN fields] AS header FROM split WHERE line_no = 1
), bound AS (
    SELECT *,
        [
            CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN field END
            FOR field IN fields
        ] AS given,
        given[list_position(header, 'local_time')] AS time_text,
        given[list_position(header, 'unit')] AS unit,
        given[list_position(header, 'runnumber')] AS run_text,
        given[list_position(header, 'mwsel')] AS load_text
    FROM split JOIN headers USING (file_id)
    WHERE line_no > 1 AND raw_line <> ''
), typed AS (
    SELECT *,
        CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
            time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
        ) THEN try_cast(time_text AS TIMESTAMP) END AS local_time,
        CASE WHEN regexp_full_match(run_text, '[+-]?\d+')
            THEN try_cast(run_text AS BIGINT) END AS run_number,
        regexp_full_match(load_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf') AS is_number
    FROM bound
)
SELECT file_id, line_no, raw_line, local_time, unit, run_number,
    CASE WHEN isfinite(try_cast(load_text AS DOUBLE)) THEN load_text::DOUBLE END AS mwsel,
    CASE
        WHEN NOT coalesce(list_has_all(header, ['local_time', 'unit', 'runnumber', 'mwsel']), false)
            THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_fields'
        WHEN time_text IS NOT NULL AND local_time IS NULL THEN 'bad_time'
        WHEN run_text IS NOT NULL AND run_number IS NULL THEN 'bad_run'
        WHEN NOT is_number THEN 'bad_load'
    END AS reason
FROM typed

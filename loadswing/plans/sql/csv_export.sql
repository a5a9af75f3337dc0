SELECT * REPLACE (
    nullif(regexp_replace(unit, '[\r\n]', ' ', 'g'), '') AS unit,
    CASE WHEN isfinite(mwsel) THEN mwsel END AS mwsel,
    nullif(regexp_replace(remark, '[\r\n]', ' ', 'g'), '') AS remark
)
FROM load_readings

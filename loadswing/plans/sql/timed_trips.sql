SELECT DISTINCT entry_id, unit, local_time AS trip_time
FROM unit_log
WHERE unit IS NOT NULL AND local_time IS NOT NULL AND lower(trim(entry_kind, ' ')) = 'trip'

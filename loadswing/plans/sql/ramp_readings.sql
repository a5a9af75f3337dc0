WITH RECURSIVE walk AS (
    SELECT unit, unnest([1, 2])::BIGINT AS run_number, -1 AS place, 0::BIGINT AS watts
    FROM plant_units
    UNION ALL
    SELECT unit, run_number, place + 1,
        greatest(0, watts + CASE WHEN (place + 1) % 30 < 15 THEN 1 ELSE -1 END * (
            500000
            + ('0x' || md5(concat_ws(':', 42, unit, run_number, place + 1))[:12])::BIGINT % 1500000
        ))
    FROM walk
    WHERE place < 119
)
SELECT TIMESTAMP '2024-01-01' + to_minutes(place) AS local_time, unit, run_number,
    ((watts + 5000) // 10000) / 100 AS mwsel
FROM walk
WHERE place >= 0

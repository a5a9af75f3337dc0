WITH curve AS (
    SELECT site_id, bucket_start, count(*) AS active_units, sum(unit_mw) AS total_mw
    FROM (
        SELECT unit, time_bucket(INTERVAL 5 MINUTES, local_time) AS bucket_start,
            avg(mwsel) AS unit_mw
        FROM {clean_readings}
        GROUP BY ALL
    ) JOIN plant_units USING (unit)
    WHERE site_id IS NOT NULL
    GROUP BY ALL
)
SELECT curve.*, curve.total_mw - earlier.total_mw AS change_mw
FROM curve
LEFT JOIN curve AS earlier
    ON earlier.site_id = curve.site_id
    AND earlier.bucket_start = curve.bucket_start - INTERVAL 5 MINUTES

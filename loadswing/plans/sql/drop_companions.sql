-- Every deep drop with each drop of another unit of its site within two minutes, or with nulls.
WITH drops AS (
    SELECT reading_id, site_id, unit, local_time, cycle_type
    FROM {graded_readings} JOIN plant_units USING (unit)
    WHERE cycle_type >= 0.5 AND local_time IS NOT NULL AND site_id IS NOT NULL
)
SELECT own.*, other.unit AS other_unit, other.reading_id AS other_id,
    abs(epoch_us(other.local_time) - epoch_us(own.local_time)) AS apart
FROM drops AS own
LEFT JOIN drops AS other
    ON other.site_id = own.site_id AND other.unit <> own.unit
    AND abs(epoch_us(other.local_time) - epoch_us(own.local_time)) <= 120e6

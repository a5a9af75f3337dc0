SELECT reading_id, site_id, unit, local_time, cycle_type,
    count(DISTINCT other_unit) AS other_units,
    first(other_unit ORDER BY apart, other_id) AS nearest_unit
FROM {drop_companions}
GROUP BY ALL

SELECT *, band_hours / sum(band_hours) OVER (PARTITION BY unit) AS time_share
FROM (
    SELECT unit, least(greatest(floor(10 * previous_mw / rated_mw), 0), 10)::INT AS band,
        sum(micros) / 3600e6 AS band_hours
    FROM {clean_intervals} JOIN plant_units USING (unit)
    WHERE micros <= 600e6 AND isfinite(rated_mw) AND rated_mw > 0
    GROUP BY ALL
)

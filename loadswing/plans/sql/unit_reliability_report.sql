WITH runs AS {run_spans}, loads AS {clean_readings}, outages AS (
    SELECT unit, trip_time AS start_time, recovery IS NULL AS is_open,
        coalesce(recovery, greatest(trip_time, (SELECT max(local_time) FROM load_readings)))
            AS end_time
    FROM (
        SELECT *, (
            SELECT min(local_time) FROM loads
            WHERE loads.unit = trip.unit AND mwsel > 0 AND local_time > trip_time
        ) AS recovery
        FROM {timed_trips} AS trip
    )
), stretches AS (
    SELECT unit, moment,
        epoch_us(lead(moment) OVER (PARTITION BY unit ORDER BY moment)) - epoch_us(moment) AS lasts,
        unit IN (SELECT unit FROM runs WHERE start_time <= moment AND moment < end_time) AS in_run,
        unit IN (SELECT unit FROM outages WHERE start_time <= moment AND moment < end_time) AS down
    FROM (
        SELECT unit, unnest([start_time, end_time]) AS moment FROM runs
        UNION SELECT unit, unnest([start_time, end_time]) FROM outages
    )
), totals AS (
    SELECT unit,
        (SELECT count(*) FROM runs WHERE runs.unit = plant_units.unit) AS starts,
        (SELECT count(*) FROM outages WHERE outages.unit = plant_units.unit) AS trips,
        coalesce(sum(lasts) FILTER (in_run AND NOT down), 0) / 3.6e9 AS service_hours,
        coalesce(sum(lasts) FILTER (down), 0) / 3.6e9 AS outage_hours,
        unit IN (SELECT unit FROM outages WHERE is_open) AS still_down
    FROM plant_units LEFT JOIN stretches USING (unit)
    GROUP BY unit
)
SELECT *, service_hours / nullif(trips, 0) AS hours_per_trip,
    outage_hours / nullif(outage_hours + service_hours, 0) AS outage_share
FROM totals

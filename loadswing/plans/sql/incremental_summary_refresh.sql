SELECT *
FROM {stream_cycle_summary}
JOIN (
    SELECT unit, run_number,
        count(DISTINCT date_trunc('week', received_at)) AS batches,
        max(date_trunc('week', received_at))::DATE AS last_batch
    FROM load_readings
    GROUP BY ALL
) USING (unit, run_number)
